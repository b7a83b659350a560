"""The fixed record contracts of the two landed entities.

A contract lists each field with its JSON type, whether it is required, its default, the allowed
values of an enum field and which defects may target it. Reading, validation, flagging,
profiling and defect injection are all driven by these objects, so they work for either entity.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    name: str
    json_type: str = "string"          # string, boolean or timestamp (a string holding ISO time)
    required: bool = False
    default: str | None = None         # text of the default, None when the field has none
    allowed: tuple[str, ...] = ()      # exact allowed values of an enum field
    eligible_missing: bool = False     # may be removed by the missing-field defect
    eligible_null: bool = False        # may be nulled by the null defect
    nullable: bool = False             # an explicit JSON null still passes the lenient check

    @property
    def is_time(self) -> bool:
        return self.json_type == "timestamp"


@dataclass(frozen=True)
class Contract:
    entity: str
    fields: tuple[Field, ...]
    key_fields: tuple[str, ...] = field(default=())
    enum_defect_fields: tuple[str, ...] = field(default=())   # targets of the invalid-enum defect

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def get(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    @property
    def missing_eligible(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.eligible_missing)

    @property
    def null_eligible(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.eligible_null)

    @property
    def time_field(self) -> str | None:
        return next((f.name for f in self.fields if f.is_time), None)

    @property
    def enum_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.allowed)


# The three event types and their generation weights.
EVENT_TYPES = ("start driving", "stopped driving", "delivered")
EVENT_TYPE_WEIGHTS = (0.40, 0.35, 0.25)

EVENT = Contract(
    entity="event",
    fields=(
        Field("event_id", default="generated id", nullable=True),
        Field("driver_id", required=True, eligible_missing=True, eligible_null=True),
        Field("company_id", required=True),
        Field("truck_id", required=True),
        Field("event_type", required=True, allowed=EVENT_TYPES, eligible_missing=True, eligible_null=True),
        Field("timestamp", json_type="timestamp", required=True, eligible_null=True),
    ),
    key_fields=("driver_id", "timestamp"),
    enum_defect_fields=("event_type",),
)

COMPANY = Contract(
    entity="company",
    fields=(
        Field("company_id", default="generated id", eligible_missing=True, eligible_null=True),
        Field("geography", default="US", allowed=("US",), eligible_missing=True, eligible_null=True),
        Field("active", json_type="boolean", default="true", eligible_missing=True, eligible_null=True),
        Field("created_at", json_type="timestamp", default="generation time", eligible_null=True),
    ),
    key_fields=("company_id",),
)

# Replacement values of the malformed-time defect, in the order they are drawn from.
MALFORMED_TIMESTAMPS = (
    "2024-13-01T00:00:00Z",
    "2024-01-32T00:00:00Z",
    "2024-01-01T25:00:00Z",
    "2024-01-01 00:00:00",
    "not-a-timestamp",
    "2024/01/01 00:00:00",
)

# Replacement values of the invalid-enum defect, all written as JSON strings.
INVALID_ENUMS = ("UNKNOWN_EVENT", "invalid-type", "123", "", "NaN")
