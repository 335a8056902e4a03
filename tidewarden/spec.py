"""Declarations shared by sources, rules and loads."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime


class Severity:
    """What a failed rule does to the load."""

    ERROR = "ERROR"  # the load stops after its violations are saved
    WARNING = "WARNING"  # the row is reported and loaded
    EXCLUDE = "WARNING_EXCLUDE"  # the row is reported and left out


class Codes:
    """Error codes of built-in checks. Codes 1 to 999 are left to user rules."""

    NO_SOURCE_FILE = 1003
    MAX_NEW_ROWS = 1005
    MAX_NEW_FRACTION = 1006
    TYPE_MISMATCH = 1013
    ONE_VALUE_PARTITION = 1015
    REQUIRED_NOT_MAPPED = 1016
    KEY_NOT_MAPPED = 1017
    PRIMARY_KEY = 1018
    LENGTH = 1020
    NUMBER_RANGE = 1021
    DATETIME_RANGE = 1022
    NOT_NULL = 1023
    FOREIGN_KEY = 1024
    REGEX = 1041
    NO_PARTITION_VALUE = 1044
    UNKNOWN_KEY = 1045
    DUPLICATE_KEY = 1046
    NEW_ROW_WARNING = 1055
    UNIQUE = 2006


class LoadFailed(Exception):
    """A load that stopped; the target is left as it was."""

    def __init__(self, code: int, message: str, details: object = None):
        super().__init__(f"[{code}] {message}")
        self.code = code
        self.details = details


@dataclass(frozen=True)
class Run:
    """Identity of one process execution, used as literal audit values."""

    process: str
    run_time: datetime
    run_id: str = ""

    @property
    def ts_literal(self) -> str:
        return self.run_time.strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class AuditNames:
    """Names of the six audit columns of a master table."""

    fh_new: str = "mdm_fhnew"
    fh_change: str = "mdm_fhchange"
    process_new: str = "mdm_processnew"
    process_change: str = "mdm_processchange"
    status: str = "mdm_statusreg"
    hash: str = "mdm_hash"

    def as_list(self) -> list[str]:
        return [self.fh_new, self.fh_change, self.process_new, self.process_change, self.status]


@dataclass(frozen=True)
class ColumnMapping:
    """How one target column is filled by a load.

    ``source`` is an input column name or SQL expression; ``None`` leaves the
    column unmapped, so inserts take ``default`` and updates keep the stored
    value. ``insert_expr`` overrides the inserted value, ``update_expr`` the
    updated one. ``keep_on_update`` sets the column on insert only.
    ``track`` adds ``<col>_old``, ``<col>_fhchange`` and ``<col>_processlog``.
    """

    name: str
    source: str | None = None
    insert_expr: str | None = None
    update_expr: str | None = None
    default: str | None = None
    keep_on_update: bool = False
    track: bool = False
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A governed table: its data columns, key and partition columns."""

    name: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type)
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    audit: AuditNames | None = field(default_factory=AuditNames)

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)
