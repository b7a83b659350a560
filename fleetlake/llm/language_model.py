"""Document likelihood under a gated recurrent language model.

The output is factored by word classes: the network gives the probability of the next word's class,
and then that of the word within its class. The most frequent words are classes of their own; the
others are classed by their last letters. Each such class names its most frequent words, as far as it
has places, and has one place for all its rarer ones, which share it by their smoothed training counts. The output biases
start at the training shares, so an untrained network equals the plain word-frequency model, and
training only adds context.

Counts cover all training texts. The network is trained where the data are: each task runs truncated
backpropagation over its part, and the tasks' weights are averaged. A text is scored as a whole, its
state carried from one window to the next. Counts of rare words reach the texts by a join, since a
vocabulary has no bound; only the most frequent words are sent to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.text import whole
from fleetlake.llm.workers import ship_package
from fleetlake.session import checkpoint_root

SENT_WORDS = 1 << 16  # most frequent words, whose counts every task gets
OWN_CLASSES = 75  # of them, the ones that are classes of their own
FORM_CLASSES = 53  # classes of all other words
CLASSES = OWN_CLASSES + FORM_CLASSES
NAMED = 40  # places in such a class: its most frequent words, and the last place for all others
PLACES = OWN_CLASSES + FORM_CLASSES * NAMED
SMOOTHING = 0.1
END = b""  # closes every text; no word is empty
STATE, EMBEDDING = 32, 16
STREAMS, WINDOW = 192, 20  # texts trained side by side, and words that errors are carried back over
ROUNDS = 4  # each trains on another part of the training texts, and together they cover all
RATE = 0.01
TOGETHER = 1024  # texts scored side by side
OUTPUTS = 8192  # words whose probabilities are worked out at once
CACHED_WORDS = 1 << 19


def words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, A to Z lower-cased, and the end."""
    return [*(text or "").encode().lower().split(), END]


def hashed(word: bytes) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def form_class(word: bytes) -> int:
    """The class of a word that has none of its own, by its last letters."""
    plain = word.rstrip(b".,!?;:*$%&#|\"'")[-2:]
    return OWN_CLASSES + int.from_bytes(plain, "big") % FORM_CLASSES


class Vocabulary(NamedTuple):
    """The most frequent words by hash, most frequent first, and the model's places for words."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray  # of these words
    total: int  # training tokens
    distinct: int
    mass: np.ndarray  # smoothed count of each place, all its words together


class _Ranks(dict):
    """A word's rank among the most frequent words, or after them its form class."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.rank = {h: k for k, h in enumerate(vocabulary.hashes.tolist())}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        rank = self[word] = self.rank.get(hashed(word), len(self.rank) + form_class(word) - OWN_CLASSES)
        return rank


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``form`` and ``n`` of every distinct word of ``texts.text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(words(text))
            yield pd.DataFrame({"word": [hashed(w) for w in found], "form": [form_class(w) for w in found],
                                "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word bigint, form int, n bigint").groupBy("word").agg(
        F.min("form").alias("form"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task gets to know of the counts: a bounded part.

    A histogram of counts gives the least count to ask for, so no more than ``SENT_WORDS`` rows are fetched.
    """
    level = F.floor(F.log2("n") * 16)
    found, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        found += r["count"]
        if found > SENT_WORDS:
            break
        least = r["level"]
    top = [] if least is None else sorted(counts.where(level >= least).collect(), key=lambda r: (-r["n"], r["word"]))
    whole_of = {r["form"]: r for r in counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}

    mass, filled = np.zeros(PLACES), [0] * FORM_CLASSES
    last = OWN_CLASSES + NAMED * np.arange(FORM_CLASSES) + NAMED - 1
    mass[last] = SMOOTHING  # one unseen word for each form
    for form, r in whole_of.items():
        mass[last[form - OWN_CLASSES]] += r["n"] + SMOOTHING * r["v"]
    places = np.zeros(len(top), dtype=np.int64)
    for k, r in enumerate(top):
        form = r["form"] - OWN_CLASSES
        places[k] = last[form]
        if k < OWN_CLASSES:
            places[k] = k
        elif min(filled) < NAMED - 1:
            to = form if filled[form] < NAMED - 1 else filled.index(min(filled))  # a full class sends words to others
            places[k] = OWN_CLASSES + NAMED * to + filled[to]
            filled[to] += 1
        if places[k] != last[form]:
            mass[places[k]] = r["n"] + SMOOTHING
            mass[last[form]] -= mass[places[k]]
    mass[last] = np.maximum(mass[last], SMOOTHING)  # rounding
    return Vocabulary(np.array([r["word"] for r in top], dtype=np.int64), np.array([r["n"] for r in top], dtype=np.int64), places,
                      sum(r["n"] for r in whole_of.values()), sum(r["v"] for r in whole_of.values()), mass)


def start(mass: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights, and output biases at the shares of classes, and of places in their class."""
    random = np.random.default_rng(3)
    make = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    named = mass[OWN_CLASSES:].reshape(FORM_CLASSES, NAMED)
    classes = np.concatenate([mass[:OWN_CLASSES], named.sum(axis=1)])
    share = lambda part, total: np.log(np.maximum(part / total, 1e-12)).astype(np.float32)  # a place may have no word
    within = np.zeros((FORM_CLASSES, STATE + 1, NAMED), np.float32)  # the last row is the bias
    within[:, STATE] = share(named, named.sum(axis=1, keepdims=True))
    return {"embed": make(PLACES, EMBEDDING) * np.float32(np.sqrt(PLACES / CLASSES)), "into": make(EMBEDDING, 3 * STATE),
            "back": make(STATE, 3 * STATE), "gates": np.zeros(3 * STATE, np.float32), "out": make(STATE, CLASSES) * np.float32(0.1),
            "bias": share(classes, classes.sum()), "within": within}


class _Within(NamedTuple):
    """The words of a window that need a choice within their class, sorted by class."""

    at: np.ndarray  # where they stand
    place: np.ndarray  # in the class
    parts: list[tuple[int, int, int]]  # class, and its first and last word

    @classmethod
    def of(cls, wanted: np.ndarray) -> _Within:
        at = np.flatnonzero(wanted >= OWN_CLASSES)
        form, place = np.divmod(wanted[at] - OWN_CLASSES, NAMED)
        order = np.argsort(form.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(form, minlength=FORM_CLASSES)).tolist()
        return cls(at[order], place[order], [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends], ends)) if b > a])

    def scores(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        out = np.empty((len(self.at), NAMED), states.dtype)
        for c, a, b in self.parts:
            np.matmul(states[a:b], weights[c], out=out[a:b])
        return out


def _classes(places: np.ndarray) -> np.ndarray:
    return np.where(places < OWN_CLASSES, places, OWN_CLASSES + (places - OWN_CLASSES) // NAMED)


def _step(net: dict[str, np.ndarray], x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit; each column is a text. ``x``: the input's part of the gates."""
    r = net["back"].T @ h
    gates = r[:2 * STATE] + x[:2 * STATE]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    keep, reset, r = gates[:STATE], gates[STATE:], r[2 * STATE:]
    new = r * reset
    new += x[2 * STATE:]
    np.tanh(new, out=new)
    after = h - new
    after *= keep
    after += new
    return after, keep, reset, new, r


def window_slopes(net: dict[str, np.ndarray], seen: np.ndarray, next_: np.ndarray, fresh: np.ndarray,
                  h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Slopes of the mean loss over one window (steps x streams), the state after it (a column a stream), and the loss.

    ``fresh`` is 0 where a text begins, which clears the state.
    """
    tape, inputs = [], net["embed"][seen]
    x = net["into"].T @ inputs.transpose(0, 2, 1) + net["gates"][:, None]
    for t in range(len(seen)):
        before = h * fresh[t]
        h, *parts = _step(net, x[t], before)
        tape.append((before, h, *parts))
    states = np.ones((*next_.shape, STATE + 1), h.dtype)  # the last column reads the bias
    for t, (_, after, *_) in enumerate(tape):
        states[t, :, :STATE] = after.T
    states = states.reshape(next_.size, -1)
    p = states @ np.vstack([net["out"], net["bias"] - net["bias"].max()])  # keeps exp() in range
    np.exp(p, out=p)
    wanted, total = next_.ravel(), next_.size
    at = np.arange(total), _classes(wanted)
    sums = p @ np.ones(CLASSES, p.dtype)
    loss = -float(np.log(p[at] / sums).mean())
    p[at] -= sums
    share = (1 / (sums * total))[:, None]  # scales the narrow factors of the products instead of p
    out = (states * share).T @ p
    above = (p @ net["out"].T) * share

    inner, d_within = _Within.of(wanted), np.zeros_like(net["within"])
    own = states[inner.at]
    q, at = inner.scores(net["within"], own), (np.arange(len(own)), inner.place)
    np.exp(q, out=q)
    q /= q.sum(axis=1, keepdims=True)
    loss -= float(np.log(q[at]).sum()) / total
    q[at] -= 1
    q /= total
    below = np.empty_like(own)
    for c, a, b in inner.parts:
        np.matmul(own[a:b].T, q[a:b], out=d_within[c])
        np.matmul(q[a:b], net["within"][c].T, out=below[a:b])
    above[inner.at] += below[:, :STATE]
    above = above.reshape(*next_.shape, STATE).transpose(0, 2, 1).copy()
    dx, back, dh = np.empty_like(x), np.zeros_like(net["back"]), np.zeros_like(h)
    for t in reversed(range(len(seen))):
        before, _, keep, reset, new, r = tape[t]
        dh += above[t]
        d_new, d_keep, d_reset = dx[t, 2 * STATE:], dx[t, :STATE], dx[t, STATE:2 * STATE]
        dh_kept = dh * keep
        np.subtract(dh, dh_kept, out=d_new)
        np.subtract(before, new, out=d_keep)
        d_keep *= d_new
        d_keep *= keep
        new *= new
        d_new *= np.subtract(1, new, out=new)
        through = dx[t].copy()  # what the state before sees: its part of the new state passes the reset gate
        through[2 * STATE:] *= reset
        np.multiply(through[2 * STATE:], r, out=d_reset)
        d_reset *= np.subtract(1, reset, out=reset)
        through[STATE:2 * STATE] = d_reset
        back += before @ through.T
        dh = net["back"] @ through
        dh += dh_kept
        dh *= fresh[t]
    dx = dx.transpose(0, 2, 1).reshape(total, -1)
    cells = seen.reshape(-1, 1) * EMBEDDING + np.arange(EMBEDDING)
    embed = np.bincount(cells.ravel(), (dx @ net["into"].T).ravel(), PLACES * EMBEDDING).astype(h.dtype).reshape(PLACES, -1)
    slopes = {"out": out[:STATE], "bias": out[STATE], "back": back, "gates": dx.sum(axis=0),
              "into": inputs.reshape(total, -1).T @ dx, "embed": embed, "within": d_within}
    return slopes, h, loss


def train_part(net: dict[str, np.ndarray], texts: list[np.ndarray]) -> dict[str, np.ndarray]:
    """The weights after one pass over some texts, given as places, by truncated backpropagation."""
    net, end = {k: v.copy() for k, v in net.items()}, 0
    joined = np.concatenate(texts)
    before = np.concatenate([np.concatenate([[end], t[:-1]]) for t in texts])
    fresh = np.ones(len(joined), np.float32)
    fresh[np.cumsum([0, *map(len, texts[:-1])])] = 0
    steps = -(-len(joined) // STREAMS)
    cut = lambda a: np.resize(a, (STREAMS, steps)).T  # the last stream is filled up from the first words
    seen, next_, fresh = cut(before), cut(joined), cut(fresh)
    h = np.zeros((STATE, STREAMS), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for n, t in enumerate(range(0, steps, WINDOW), 1):
        slopes, h, _ = window_slopes(net, seen[t:t + WINDOW], next_[t:t + WINDOW], fresh[t:t + WINDOW], h)
        rate = RATE / (1 + n / 200) / (1 - 0.9 ** n) * (1 - 0.99 ** n) ** 0.5
        for k, slope in slopes.items():
            np.clip(slope, -1, 1, out=slope)
            mean[k] *= 0.9
            mean[k] += 0.1 * slope
            slope *= slope
            slope *= 0.01
            square[k] *= 0.99
            square[k] += slope
            np.sqrt(square[k], out=slope)
            slope += 1e-7
            np.divide(mean[k], slope, out=slope)
            slope *= rate
            net[k] -= slope
    return net


def place_scores(net: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each text's sequence of places; the state runs through the whole text."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    out, inputs = np.zeros(len(texts)), net["embed"] @ net["into"] + net["gates"]
    # The bias is one more row, read by a state that is always 1, and shifted so that exp() stays in range.
    output = np.vstack([net["out"], net["bias"] - net["bias"].max()]).astype(np.float32)
    states = np.ones((OUTPUTS + TOGETHER, STATE + 1), np.float32)
    wanted, owner = np.empty(len(states), np.int64), np.empty(len(states), np.int64)

    def settle(size: int) -> np.ndarray:
        """What the words held so far add to each text of this group."""
        held, places = states[:size], wanted[:size]
        scores = held @ output
        logs = scores[np.arange(size), _classes(places)]
        logs -= np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
        inner = _Within.of(places)
        scores = inner.scores(net["within"], held[inner.at])
        own = scores[np.arange(len(scores)), inner.place]
        logs[inner.at] += own - np.log(np.exp(scores, out=scores) @ np.ones(NAMED, np.float32))
        return np.bincount(owner[:size], weights=logs, minlength=TOGETHER)

    for first in range(0, len(order), TOGETHER):
        own = order[first:first + TOGETHER]
        lengths = np.array([len(texts[k]) for k in own])
        joined, starts = np.concatenate([texts[k] for k in own]), np.cumsum(lengths) - lengths
        h, seen, sums, size = np.zeros((STATE, len(own)), np.float32), np.zeros(len(own), np.int64), np.zeros(TOGETHER), 0
        active, rows = len(own), np.arange(len(own))
        for t in range(lengths[0]):
            while lengths[active - 1] <= t:
                active -= 1
            h = _step(net, inputs[seen[:active]].T.copy(), h[:, :active])[0]
            seen = joined[starts[:active] + t]
            states[size:size + active, :STATE], wanted[size:size + active], owner[size:size + active] = h.T, seen, rows[:active]
            size += active
            if size >= OUTPUTS:
                sums += settle(size)
                size = 0
        out[own] = (sums + settle(size))[:len(own)] / np.log(10)
    return out


def scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows where ``held_out`` is false. A null text is empty and has its end only.
    Repeated rows are scored, and learned from, each on its own; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    ship_package()
    texts = docs.select("doc_id", whole(F.col("text")).alias("text"), held_out.alias("held_out"))
    learned = texts.where("NOT held_out")
    counts = count_words(learned).checkpoint()
    known = vocabulary(counts)
    sent = len(known.hashes)
    places = np.concatenate([known.places, OWN_CLASSES + NAMED * np.arange(FORM_CLASSES) + NAMED - 1])  # by rank
    own_log = np.concatenate([np.log10(known.counts + SMOOTHING), np.zeros(FORM_CLASSES)])
    place_log = np.log10(np.maximum(known.mass, SMOOTHING))
    net = start(known.mass)

    for turn in range(ROUNDS):
        def train(batches: Iterator[pd.DataFrame], net=net) -> Iterator[pd.DataFrame]:
            ranks, size = _Ranks(known), 0
            for batch in batches:
                rows = [places[np.fromiter(map(ranks.__getitem__, w), np.int64, len(w))] for w in map(words, batch["text"])]
                if rows:
                    net, size = train_part(net, rows), size + sum(map(len, rows))
            if size:
                flat = np.concatenate([net[k].ravel() for k in sorted(net)]).astype(float)
                yield pd.DataFrame({"weights": [flat * size], "size": [size]})

        part = learned.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn)
        trained = part.select("text").mapInPandas(train, "weights array<double>, size bigint")
        means = trained.select("size", F.posexplode("weights").alias("at", "value")).groupBy("at").agg(
            (F.sum("value") / F.sum("size")).alias("value")).collect()  # one row a weight
        if means:
            flat, first, after = np.empty(len(means), dtype=np.float32), 0, {}
            flat[[r["at"] for r in means]] = [r["value"] for r in means]
            for k in sorted(net):
                after[k] = flat[first:first + net[k].size].reshape(net[k].shape)
                first += net[k].size
            net = after

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = _Ranks(known)
        for batch in batches:
            rows, rare, fixed, base, common = [], [], [], [], []
            for found in map(words, batch["text"]):
                at = np.fromiter(map(ranks.__getitem__, found), np.int64, len(found))
                own, logs = places[at], own_log[at]
                rows.append(own)
                rare.append([hashed(found[k]) for k in np.flatnonzero(at >= sent)])
                fixed.append(-place_log[own].sum())
                base.append(logs.sum())
                common.append(len(at) - len(rare[-1]))
            base = np.array(base)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "row": batch["row"],
                                "n_tokens": [len(r) for r in rows], "common": common, "rare": rare, "base": base,
                                "model": place_scores(net, rows) + base + np.array(fixed)})

    scored = texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        score, "doc_id bigint, held_out boolean, row bigint, n_tokens bigint, common bigint, rare array<bigint>, "
               "base double, model double").checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log"))
    mass = float(np.log10(known.total + SMOOTHING * (known.distinct + 1)))
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), (F.col("base") + log - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("model") + log).alias("score"))
