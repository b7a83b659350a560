"""Record checks on parsed bronze lines (see :mod:`fleetlake.sources.bronze`).

Two levels, both driven by a :class:`~fleetlake.contracts.Contract`:

* **lenient** (``is_valid``): the generator's own record check. An absent optional field takes
  its default, a zone-less time passes and is read as UTC. It decides the valid counts.
* **strict** (``quality_flags``): the silver check. No defaults, the zone is required, and every
  reason is listed: ``missing_field:f``, ``null_value:f``, ``wrong_type:f``, ``invalid_enum:f``,
  ``malformed_timestamp:f``, or ``unparseable_json`` alone for a line that is not an object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.contracts import COMPANY, EVENT, Contract, Field
from fleetlake.functions import jsonfields as J
from fleetlake.functions.arrays import string_set
from fleetlake.functions.timefmt import has_zone, parse_instant
from fleetlake.sources.bronze import kind_col


def _expected_kind(f: Field) -> str:
    return J.BOOLEAN if f.json_type == "boolean" else J.STRING


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def parsed_time_col(name: str) -> str:
    return f"{name}__instant"


def zoned_time_col(name: str) -> str:
    return f"{name}__zoned"


def with_time_parts(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Parses each time field once: its instant (zone optional) and, for a real time, whether it carried a zone."""
    parts = {}
    for f in contract.fields:
        if f.is_time:
            v = F.col(f.name)
            parts[parsed_time_col(f.name)] = parse_instant(v)
            parts[zoned_time_col(f.name)] = has_zone(v)
    return parsed.withColumns(parts)


def lenient_valid(contract: Contract) -> Column:
    """True when a parsed line (with :func:`with_time_parts`) passes the lenient record check."""
    conds = [F.col("is_object")]
    for f in contract.fields:
        k = F.col(kind_col(f.name))
        v = F.col(f.name)
        kinds = [_expected_kind(f)]
        if not f.required:
            kinds.append(J.ABSENT)
        if f.nullable:
            kinds.append(J.NULL)
        ok = k.isin(*kinds)
        if f.allowed:
            ok = ok & ((k != J.STRING) | v.isin(*f.allowed))
        if f.is_time:
            ok = ok & ((k != J.STRING) | F.col(parsed_time_col(f.name)).isNotNull())
        conds.append(ok)
    return F.coalesce(_all(conds), F.lit(False))


def quality_flags(contract: Contract) -> Column:
    """Sorted strict reasons of a parsed line (with :func:`with_time_parts`); empty when clean."""
    parts = []
    for f in contract.fields:
        k = F.col(kind_col(f.name))
        v = F.col(f.name)
        parts.append(F.when(k == J.ABSENT, F.lit(f"missing_field:{f.name}")))
        parts.append(F.when(k == J.NULL, F.lit(f"null_value:{f.name}")))
        parts.append(F.when(~k.isin(J.ABSENT, J.NULL, _expected_kind(f)), F.lit(f"wrong_type:{f.name}")))
        if f.allowed:
            parts.append(F.when((k == J.STRING) & ~v.isin(*f.allowed), F.lit(f"invalid_enum:{f.name}")))
        if f.is_time:
            real = F.col(parsed_time_col(f.name)).isNotNull() & F.col(zoned_time_col(f.name))
            parts.append(F.when((k == J.STRING) & ~real, F.lit(f"malformed_timestamp:{f.name}")))
    flags = string_set(F.array(*parts))
    return F.when(F.col("is_object"), flags).otherwise(F.array(F.lit("unparseable_json")))


def with_event_checks(parsed: DataFrame) -> DataFrame:
    """Adds ``is_valid``, ``ts`` (the instant of valid rows) and ``quality_flags`` to event lines."""
    parsed = with_time_parts(parsed, EVENT).withColumns({"is_valid": lenient_valid(EVENT),
                                                         "quality_flags": quality_flags(EVENT)})
    return parsed.withColumn("ts", F.when(F.col("is_valid"), F.col(parsed_time_col("timestamp"))))


def with_company_checks(parsed: DataFrame) -> DataFrame:
    """Adds the lenient verdict, strict flags and typed values (defaults applied) to company lines.

    Typed values are null for corrupt rows. A missing ``company_id`` or ``created_at`` stays null
    rather than being invented.
    """
    parsed = with_time_parts(parsed, COMPANY)
    df = parsed.withColumns({"is_valid": lenient_valid(COMPANY), "quality_flags": quality_flags(COMPANY)})
    ok = F.col("is_valid")
    return df.withColumns({
        "company_id_v": F.when(ok, F.col("company_id")),
        "geography_v": F.when(ok, F.coalesce(F.col("geography"), F.lit("US"))),
        "active_v": F.when(ok, F.coalesce(F.col("active") == "true", F.lit(True))),
        "created_at_v": F.when(ok, F.col(parsed_time_col("created_at"))),
    })
