"""Toxic language by a weighted finite-state grammar over clauses.

A first transducer turns words into signs: insult, threat, target, negation, reported speech, passive, end of
a clause. Insults are stems learned from labelled texts; the other signs are short word lists. Small
transducers then read the signs of a clause side by side, as one composed machine: each notes its own
pattern (an insult, a threat against a target, a negation just before, a report). The clause's
patterns, not single words, carry the weights, which are fitted to the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.labelled import training_rows
from fleetlake.llm.workers import ship_package

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PASSIVE, HARMED, OBJECT, END = ".ihtnrbdo;"
SIGNS = (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PASSIVE, HARMED, OBJECT)
# Words of each sign in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy crush murder strangle stab shoot killing hurting murdering "
            "töten töte tötet umbringen umbringe verletzen verletze erschießen erschieße erschlagen erschlage "
            "tuer tuerai tuerons tuera frapper frapperai détruire détruirai "
            "matar mataré mataremos matará golpear golpearé destruir destruiré",
    PASSIVE: "be wirst wird werdet werden seras serez sera seront serás será serán",
    HARMED: "killed hurt destroyed crushed murdered strangled stabbed shot getötet umgebracht verletzt erschossen "
            "erschlagen tué tuée tués tuées frappé frappée détruit détruite asesinado asesinada golpeado golpeada",
    TARGET: "you your he she they him her them du ihr er sie tu toi vous il elle ils tú usted él ella ellos",
    OBJECT: "dich euch te os",  # these come before the verb
    NEGATION: "not never no isn't aren't nicht kein keine nie ne pas jamais nunca",
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SIGN_OF = {word: sign for sign, words in reversed(WORDS.items()) for word in words.split()}  # of two signs the first
CLAUSE_END = (".", ",", "!", "?", ";", ":")
STEM = range(5, 9)  # lengths of learned stems: shorter ones begin too many harmless words; whole words are learned besides
LEAST_ODDS = 3.0  # of a stem, as a logarithm
MOST_CHANCE = -14.0  # log of the chance that a harmless stem falls into toxic texts as often
SAME_SHARE = 0.9  # of a stem's toxic texts that a longer one must have to replace it
PER_LABEL = 1_500  # labelled documents of each class the grammar is fitted on, at most
CACHED_WORDS = 1 << 20

# One small transducer for each pattern: state 0 at a clause's start; (state, sign) -> next state.
# A pair that is missing keeps the state. A transducer's last state says that its pattern was found.
MACHINES = {
    "insult": {(0, INSULT): 1},
    "threat": {(0, TARGET): 1, (0, OBJECT): 2, (1, OBJECT): 2, (0, THREAT): 3, (1, THREAT): 3, (2, THREAT): 5,
               (3, TARGET): 5, (3, OBJECT): 5, (1, PASSIVE): 4, (2, PASSIVE): 4, (4, HARMED): 5, (4, THREAT): 5},
    "target": {(0, TARGET): 1, (0, OBJECT): 1, (0, INSULT): 2, (1, INSULT): 3, (2, TARGET): 3, (2, OBJECT): 3},
    "negated": {(0, NEGATION): 1, (1, OTHER): 2, (2, OTHER): 0, (1, INSULT): 3, (2, INSULT): 3,
                (1, THREAT): 3, (2, THREAT): 3, (1, HARMED): 3, (2, HARMED): 3},
    "reported": {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2, (1, HARMED): 2},
}
ACCEPTING = {name: max(arcs.values()) for name, arcs in MACHINES.items()}


def compose() -> dict[tuple[int, str], int]:
    """The machine that runs all of MACHINES side by side: its states number their states together."""
    sizes = [end + 1 for end in ACCEPTING.values()]
    number = {states: n for n, states in enumerate(product(*map(range, sizes)))}
    return {(n, sign): number[tuple(arcs.get((s, sign), s) for s, arcs in zip(states, MACHINES.values(), strict=True))]
            for states, n in number.items() for sign in SIGNS}


def outputs() -> list[int]:
    """For each composed state at a clause's end, the clause's pattern: -1, or the place of its weight."""
    found = []
    for states in product(*(range(end + 1) for end in ACCEPTING.values())):
        insult, threat, target, negated, reported = (
            s == end for s, end in zip(states, ACCEPTING.values(), strict=True))
        found.append((reported + 2 * negated + 4 * target if insult else 8 + reported + 2 * negated) if insult or threat else -1)
    return found


ARCS, PATTERN_OF, PATTERNS = compose(), outputs(), 12
MARKED = re.compile(f"[{INSULT}{THREAT}{HARMED}]")


class Grammar(NamedTuple):
    """Stems and whole words that insult, and the weights of clause patterns, the base weight last."""

    stems: frozenset[str]
    words: frozenset[str]
    weights: np.ndarray


class Signs(dict):
    """The first transducer: a word's signs, worked out when first asked for."""

    def __init__(self, grammar: Grammar):
        super().__init__()
        self.grammar = grammar

    def __missing__(self, word: str) -> str:
        plain = word.lower().strip(".,!?;:*$%&#|\"'()")
        insult = plain in self.grammar.words or any(plain[:n] in self.grammar.stems for n in STEM if n <= len(plain))
        sign = INSULT if insult else SIGN_OF.get(plain, OTHER)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = sign = sign + END if word.endswith(CLAUSE_END) else sign
        return sign


def clause_patterns(text: str, signs: Signs) -> np.ndarray:
    """How often each clause pattern occurs in a text, as log(1 + count), and a last 1 for the base weight."""
    counts = np.zeros(PATTERNS + 1)
    for clause in "".join(map(signs.__getitem__, text.split())).split(END):
        if not MARKED.search(clause):
            continue
        state = 0
        for sign in clause:
            state = ARCS[state, sign]
        if PATTERN_OF[state] >= 0:
            counts[PATTERN_OF[state]] += 1
    counts = np.log1p(counts)
    counts[-1] = 1
    return counts


def parts_of(text: str) -> set[tuple[str, bool]]:
    """A text's words and word stems; the flag tells whole words."""
    words = {w.lower().strip(".,!?;:*$%&#|\"'()") for w in text.split()}
    return {(w, True) for w in words if len(w) > 2} | {(w[:n], False) for w in words for n in STEM if n < len(w)}


def insults(texts: list[str], labels: list[int]) -> tuple[frozenset[str], frozenset[str]]:
    """Stems and whole words that mark toxic texts. Copies of a text count once.

    A stem gives way to a longer stem or word that occurs in nearly as many toxic texts.
    """
    counts, seen = (Counter(), Counter()), dict(zip(texts, labels, strict=True))
    for text, label in seen.items():
        counts[label].update(parts_of(text))
    toxic, clean = sum(seen.values()), len(seen) - sum(seen.values())
    share = np.log((toxic + 0.5) / (len(seen) + 1))
    kept = {part for part, n in counts[1].items() if n * share <= MOST_CHANCE
            and np.log((n + 0.5) / (toxic + 1)) - np.log((counts[0][part] + 0.5) / (clean + 1)) >= LEAST_ODDS}
    longer = Counter()
    for part, whole in kept:
        for n in range(STEM.start, len(part) + whole):
            longer[part[:n]] = max(longer[part[:n]], counts[1][part, whole])
    stems = frozenset(p for p, whole in kept if not whole and longer[p] < SAME_SHARE * counts[1][p, whole])
    return stems, frozenset(p for p, whole in kept if whole)


# How toxic each pattern is at a first guess: 1 for a plain insult or threat, less where it is denied or reported.
GUESS = np.array([1, 0.3, 0.6, 0.3, 1, 0.3, 0.6, 0.3, 1, 0.3, 0.3, 0.3])


def pattern_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights, drawn towards the first guess.

    The guess is set against the base weight that the texts ask for: a single clause of a plain pattern makes
    a text toxic, with odds of e^2, unless labels say otherwise. So threats count even where no labelled text has one.
    """
    base = -3.0
    for _ in range(3):
        guess = np.append(GUESS * (2 - base) / np.log(2), base)
        at = _drawn(rows, labels, guess)
        base = at[-1]
    return at


def _drawn(rows: np.ndarray, labels: np.ndarray, guess: np.ndarray) -> np.ndarray:
    at = guess.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (p - labels) + 0.1 * (at - guess)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(at)), slope)
        at = at - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return at


def fit(texts: list[str], labels: list[int]) -> Grammar:
    """The grammar of some labelled texts; without toxic texts it knows threats only."""
    blank = Grammar(*insults(texts, labels), np.zeros(PATTERNS + 1))
    signs = Signs(blank)
    rows = np.array([clause_patterns(t, signs) for t in texts]).reshape(-1, PATTERNS + 1)
    return blank._replace(weights=pattern_weights(rows, np.array(labels, dtype=float)))


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, per_label: int = PER_LABEL) -> Grammar:
    """Fits the grammar on a bounded sample of labelled documents outside the held-out fold."""
    rows = training_rows(docs, labels, "toxic", folds, fold, per_label).orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["label"].tolist())


def scorer(grammar: Grammar) -> Column:
    """A column function from text to the probability that it is toxic; a null text is empty."""
    ship_package()

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        signs = Signs(grammar)
        for batch in texts:
            rows = np.array([clause_patterns(t or "", signs) for t in batch]).reshape(-1, PATTERNS + 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ grammar.weights, -30, 30))))

    return probability
