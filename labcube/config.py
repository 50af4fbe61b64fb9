"""Job configuration.

The surveillance jobs pick their input fields and publishing identity from
metadata codes.  These values come from the laboratory system's setup and are
kept together here so that a deployment can override them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone


@dataclass(frozen=True)
class Config:
    # Element code of the organism field.
    organism_code: str = "organism"
    # Element uid of the sample-type field.
    sample_uid: str = "Kq7SmpT2xLa"
    # Element code of the ward field.
    ward_code: str = "WARD_TYPE"
    # Uid of the element group whose members are antibiotic result fields.
    antibiotic_group_uid: str = "Wb3AbxG9rTe"
    # Code suffix of the antibiotic-result targets; tested literally.
    target_suffix: str = "_AW"
    # SQL LIKE pattern the code-convention report uses for those targets.
    target_like: str = "%_AW"
    # Number of leading code characters the code-convention report compares.
    organism_prefix_len: int = 3
    # Category combo of the sample-type cells.
    sample_combo_id: int = 102161
    # Attribute option combo of every published value.
    attribute_option_combo_id: int = 20
    # storedby tag of rows the publishing jobs write; by default the most common one in the aggregate table.
    stored_by: str | None = None
    # Period type name of the published periods.
    period_type: str = "Monthly"
    # Metadata inspection defaults: the combo and option whose cells are listed.
    inspect_combo_id: int = 102161
    inspect_combo_uid: str = "K0PhCjTYCc1"
    inspect_option_id: int = 101602
    # Largest metadata lookup, in rows, that jobs broadcast to every task.
    max_broadcast_rows: int = 2_000_000

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT_CONFIG = Config()

# Logical run time used when a publishing job is given none.  Publishing is
# deterministic in its run time, so a rerun with the same value rewrites the
# same tables; pass the scheduler's logical time in production, or set the
# Spark conf ``spark.labcube.runTime``.
DEFAULT_RUN_TS = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# The "since" cutoff the incremental jobs use when none is given.
DEFAULT_SINCE = datetime(2024, 7, 1, 0, 0, 0)
