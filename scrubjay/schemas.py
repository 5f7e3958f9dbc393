"""Declared schemas and constraints of the five account tables.

Every field is nullable: the tables are exported as they stand and may break
any constraint the database declares.  The declared constraints are kept here
as data so that the constraint audit can check them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_NAMES = ("auth", "users", "user_roles", "user_divisions", "user_logs")

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "auth": _struct(
        ("id", _L), ("email", _S), ("password", _S), ("created_at", _TS), ("updated_at", _TS)
    ),
    "users": _struct(
        ("id", _L), ("auth_id", _L), ("full_name", _S), ("username", _S), ("birth_date", _D),
        ("bio", _S), ("long_bio", _S), ("profile_json", _S), ("address", _S),
        ("phone_number", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "user_roles": _struct(("id", _L), ("user_id", _L), ("role", _S), ("created_at", _TS)),
    "user_divisions": _struct(
        ("id", _L), ("user_id", _L), ("division_name", _S), ("created_at", _TS)
    ),
    "user_logs": _struct(("id", _L), ("user_id", _L), ("action", _S), ("created_at", _TS)),
}

# Log rows waiting to be inserted: no id yet.
INCOMING_LOGS_SCHEMA = _struct(("user_id", _L), ("action", _S), ("created_at", _TS))

# Columns that hold secrets and never appear in reports, lookups or statistics.
SECRET_COLUMNS = {"auth": ("password",)}

# Declared constraints of the account database.
PRIMARY_KEYS = {name: "id" for name in TABLE_NAMES}
UNIQUE = (("auth", "email"), ("users", "username"))
NOT_NULL = (
    ("auth", "email"), ("auth", "password"), ("users", "full_name"), ("users", "username"),
    ("user_roles", "role"), ("user_logs", "action"), ("user_divisions", "division_name"),
)
# (child table, child column, parent table); the parent column is always id.
FOREIGN_KEYS = (
    ("users", "auth_id", "auth"), ("user_roles", "user_id", "users"),
    ("user_logs", "user_id", "users"), ("user_divisions", "user_id", "users"),
)
# Declared VARCHAR lengths.
MAX_LENGTHS = (
    ("auth", "email", 100), ("auth", "password", 255), ("users", "full_name", 100),
    ("users", "username", 50), ("users", "phone_number", 20), ("user_roles", "role", 50),
    ("user_logs", "action", 100), ("user_divisions", "division_name", 100),
)
JSON_COLUMNS = (("users", "profile_json"),)

# Keys the database indexes; tables are laid out for lookups on them.
LOOKUP_KEYS = (
    ("users", "auth_id"), ("users", "username"), ("user_roles", "user_id"),
    ("user_logs", "user_id"), ("user_divisions", "user_id"),
    ("user_divisions", "division_name"), ("auth", "email"),
)


@dataclass(frozen=True)
class Tables:
    """The five account tables as DataFrames, passed together to jobs."""

    auth: DataFrame
    users: DataFrame
    user_roles: DataFrame
    user_divisions: DataFrame
    user_logs: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed)

    @classmethod
    def from_dict(cls, frames: dict[str, DataFrame]) -> "Tables":
        return cls(**{name: frames[name] for name in TABLE_NAMES})
