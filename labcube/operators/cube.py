"""The monthly cell-count cube.

Every count report has the same shape: map each event's organism value to
target elements, map its other fields (sample type, antibiotic result, ward)
to category options, take the per-event product of those mappings, resolve
each combination to the cells of a combo that contain all of its options, and
count per target, site, month and cell.  ``CubeSpec`` says which mappings and
which combo rule a report uses; ``cell_counts`` runs it.

Plan, with scale in mind:

* The value table is scanned once for all roles.  A small ``fields`` lookup
  tags each row with its role, and one ``value map`` lookup, keyed by
  (role, field, key), gives the mapped id.  Both are metadata-sized and are
  broadcast after a size check, so the facts are not shuffled for mapping.
* Mapped rows are dealt by event over tasks whose number grows with the value
  table, so that a task's memory doesn't.  There they are deduplicated per
  (event, role, field, value, mapped id), gathered to one short list per event
  and joined to the events, without being moved again.
* The per-event product multiplies weights instead of repeating rows, cells
  are resolved by one equi-join on (combo, most selective option) plus
  containment tests, and the final sum is partially aggregated before the
  shuffle on the report key.  Counts are sums of products, which is exact
  because the measure (joined rows) is additive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcube.config import Config
from labcube.functions.codes import first_char, non_blank
from labcube.functions.dates import month_end, month_start
from labcube.operators import crosswalks as xw
from labcube.operators.eav import config_fields
from labcube.operators.sizing import bounded_broadcast, bounded_broadcast_all, dealt
from labcube.sources.tables import Tables

TARGET, SAMPLE, RESULT, WARD = 0, 1, 2, 3
ROLE_NAMES = {TARGET: "target", SAMPLE: "sample", RESULT: "result", WARD: "ward"}
# A field-independent lookup row matches any field of its role.
ANY_FIELD = -1


@dataclass(frozen=True)
class CubeSpec:
    """Which mappings and combo rule a count report uses.

    target: ``tag_suffixed`` (tagged, code ends with the literal suffix),
        ``tag_unsuffixed`` (tagged, non-NULL code without it), ``code`` (code
        equals the value) or ``prefix_like`` (code LIKE the pattern and its
        first characters equal the value).
    result: None, ``tags`` (through option tags) or ``initial`` (option coded
        field code + '_' + first letter of the value).
    combo: ``target`` (cells of the target's combo) or ``sample_combo`` (cells
        of the fixed sample-type combo, whatever the target).
    exclude_sample_combo: drop the sample-type combo from the cell lookup.
    """

    target: str
    sample: bool = True
    result: str | None = None
    ward: bool = False
    combo: str = "target"
    exclude_sample_combo: bool = True

    @property
    def values_bounded(self) -> bool:
        """Every mapped value equals a lookup key (false for results mapped by first letter)."""
        return self.result != "initial"

    @property
    def branch_modes(self) -> list[tuple[int, str | None]]:
        modes: list[tuple[int, str | None]] = [(TARGET, self.target)]
        if self.sample:
            modes.append((SAMPLE, None))
        if self.result:
            modes.append((RESULT, self.result))
        if self.ward:
            modes.append((WARD, None))
        return modes

    @property
    def roles(self) -> list[int]:
        roles = [TARGET]
        if self.sample:
            roles.append(SAMPLE)
        if self.result:
            roles.append(RESULT)
        if self.ward:
            roles.append(WARD)
        return roles


# ---------------------------------------------------------------- lookups


def target_lookup(tables: Tables, cfg: Config, mode: str) -> DataFrame:
    """(key, mapped_id, combo) of organism targets under a mapping mode."""
    if mode in ("tag_suffixed", "tag_unsuffixed"):
        tags = xw.target_tag_crosswalk(tables, cfg)
        keep = F.col("aw") if mode == "tag_suffixed" else ~F.col("aw")
        return tags.filter(keep).select(
            F.col("organism_value").alias("key"), F.col("deid").alias("mapped_id"),
            F.col("categorycomboid").alias("combo"),
        )
    de = tables.dataelement.filter(F.col("code").isNotNull())
    if mode == "code":
        return de.select(
            F.col("code").alias("key"), F.col("dataelementid").alias("mapped_id"),
            F.col("categorycomboid").alias("combo"),
        )
    if mode == "prefix_like":
        return de.filter(F.col("code").like(cfg.target_like)).select(
            F.left("code", F.lit(cfg.organism_prefix_len)).alias("key"),
            F.col("dataelementid").alias("mapped_id"),
            F.col("categorycomboid").alias("combo"),
        )
    raise ValueError(f"unknown target mapping {mode!r}")


def _branch(role: int, fields: DataFrame, lookup: DataFrame, field_specific: bool, by_initial: bool):
    """Field-role rows and value-map rows of one mapping branch."""
    f = fields.select(
        "dataelementid",
        F.lit(role).alias("role"),
        F.lit(by_initial).alias("by_initial"),
        F.lit(field_specific).alias("field_specific"),
    )
    if not field_specific:
        lookup = lookup.withColumn("map_field", F.lit(ANY_FIELD).cast("bigint"))
    if "combo" not in lookup.columns:
        lookup = lookup.withColumn("combo", F.lit(None).cast("bigint"))
    m = lookup.select(
        F.lit(role).alias("role"), "map_field", "key", F.col("mapped_id").cast("bigint"),
        F.col("combo").cast("bigint"),
    )
    return f, m


def branch_lookups(tables: Tables, cfg: Config, branch_modes: list[tuple[int, str | None]]):
    """The (fields, value map) lookup pair of a list of (role, mapping mode), unchecked."""
    fields = config_fields(tables, cfg)
    options = xw.options_by_code(tables).select(
        F.col("code").alias("key"), F.col("categoryoptionid").alias("mapped_id")
    )
    parts = []
    for role, mode in branch_modes:
        if role == TARGET:
            parts.append(_branch(TARGET, fields["organism"], target_lookup(tables, cfg, mode), False, False))
        elif role == SAMPLE:
            parts.append(_branch(SAMPLE, fields["sample"], options, False, False))
        elif role == WARD:
            parts.append(_branch(WARD, fields["ward"], options, False, False))
        elif role == RESULT and mode == "tags":
            res = xw.result_option_crosswalk(tables, cfg).select(
                F.col("dataelementid").alias("map_field"), F.col("result_value").alias("key"),
                F.col("categoryoptionid").alias("mapped_id"),
            )
            parts.append(_branch(RESULT, fields["antibiotic"], res, True, False))
        elif role == RESULT and mode == "initial":
            res = xw.result_option_by_initial(tables, cfg).select(
                F.col("dataelementid").alias("map_field"), F.col("initial").alias("key"),
                F.col("categoryoptionid").alias("mapped_id"),
            )
            parts.append(_branch(RESULT, fields["antibiotic"], res, True, True))
        else:
            raise ValueError(f"unknown mapping {role!r}/{mode!r}")
    field_roles = reduce(DataFrame.unionByName, [p[0] for p in parts]).distinct()
    value_map = reduce(DataFrame.unionByName, [p[1] for p in parts]).distinct()
    return field_roles, value_map


def branches(tables: Tables, cfg: Config, spec: CubeSpec) -> tuple[DataFrame, DataFrame]:
    """The (fields, value map) lookup pair of a spec, before size checks."""
    return branch_lookups(tables, cfg, spec.branch_modes)


@dataclass
class Lookups:
    field_roles: DataFrame
    value_map: DataFrame


def build_lookups(tables: Tables, cfg: Config, spec: CubeSpec) -> Lookups:
    return build_branch_lookups(tables, cfg, spec.branch_modes)


def build_branch_lookups(tables: Tables, cfg: Config, branch_modes: list[tuple[int, str | None]]) -> Lookups:
    checked = bounded_broadcast_all(list(branch_lookups(tables, cfg, branch_modes)), cfg.max_broadcast_rows)
    return Lookups(checked[0], checked[1])


@dataclass
class CubeLookups:
    """Every metadata lookup a cube run joins, size-checked together."""

    values: Lookups
    cells: DataFrame
    periods: DataFrame


def build_cube_lookups(tables: Tables, cfg: Config, spec: CubeSpec, monthly_periods_only: bool = False) -> CubeLookups:
    field_roles, value_map = branches(tables, cfg, spec)
    checked = bounded_broadcast_all(
        [field_roles, value_map, cell_keys(cell_bridge_for(tables, cfg, spec), _option_order(spec)), periods_for(tables, cfg, monthly_periods_only)],
        cfg.max_broadcast_rows,
    )
    return CubeLookups(Lookups(checked[0], checked[1]), checked[2], checked[3])


# ---------------------------------------------------------------- mapping


def map_values(values: DataFrame, lookups: Lookups) -> DataFrame:
    """Tag value rows with role and mapped id (rows not yet deduplicated).

    ``values`` has programstageinstanceid, dataelementid, value; blank and NULL
    values are dropped here.  Output: programstageinstanceid, role,
    dataelementid, value, mapped_id, combo.
    """
    v = values.select("programstageinstanceid", "dataelementid", "value").filter(non_blank(F.col("value")))
    tagged = v.join(lookups.field_roles, "dataelementid")
    keyed = tagged.select(
        "programstageinstanceid", "dataelementid", "value", "role",
        F.when(F.col("field_specific"), F.col("dataelementid")).otherwise(F.lit(ANY_FIELD)).alias("map_field"),
        F.when(F.col("by_initial"), first_char(F.col("value"))).otherwise(F.col("value")).alias("key"),
    )
    return keyed.join(lookups.value_map, ["role", "map_field", "key"]).select(
        "programstageinstanceid", "role", "dataelementid", "value", "mapped_id", "combo"
    )


def mapped_values(tables: Tables, lookups: Lookups) -> DataFrame:
    """One row per distinct (event, role, field, value, mapped id), events not yet checked."""
    return dealt(tables, map_values(tables.trackedentitydatavalue, lookups)).distinct()


def weighted_entries(mapped: DataFrame) -> DataFrame:
    """Per (event, role, mapped id, combo): weight = number of distinct (field, value) rows."""
    return mapped.groupBy("programstageinstanceid", "role", "mapped_id", "combo").agg(
        F.count(F.lit(1)).alias("w")
    )


def event_frame(tables: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    """Events with site and month bounds (NULL bounds for a missing date)."""
    return tables.programstageinstance.select(
        "programstageinstanceid",
        F.col("organisationunitid").alias("sourceid"),
        month_start("executiondate").alias("startdate"),
        month_end("executiondate").alias("enddate"),
        *extra,
    )


def per_event_lists(entries: DataFrame, events: DataFrame, entry_cols: list[str]) -> DataFrame:
    """Gather each event's entries into one list and attach the event's columns.

    Events without entries, and entries of events that do not exist, drop out.
    """
    lists = entries.groupBy("programstageinstanceid").agg(
        F.collect_list(F.struct(*entry_cols)).alias("entries")
    )
    return lists.join(events, "programstageinstanceid")


def per_event_sets(mapped: DataFrame, events: DataFrame) -> DataFrame:
    """Each event's distinct mapped rows as one set, joined to the events.

    Exact copies (however many) collapse.  Used when every
    mapped value equals a lookup key, which bounds an event's set by the
    metadata size.  Each entry has weight 1; an event's repeated mapped ids
    (from different fields or values) stay separate entries.
    """
    sets = mapped.groupBy("programstageinstanceid").agg(
        F.collect_set(F.struct("role", "dataelementid", "value", "mapped_id", "combo")).alias("_set")
    )
    lists = sets.select(
        "programstageinstanceid",
        F.transform(
            "_set",
            lambda e: F.struct(e["role"].alias("role"), e["mapped_id"].alias("mapped_id"), e["combo"].alias("combo"),
                               F.lit(1).cast("bigint").alias("w")),
        ).alias("entries"),
    )
    return lists.join(events, "programstageinstanceid")


def _has_role(role: int):
    return lambda e: e["role"] == F.lit(role)


def explode_roles(df: DataFrame, roles: list[int]) -> DataFrame:
    """Per-event product: one row per choice of one entry of each role."""
    for role in roles:
        df = df.withColumn(ROLE_NAMES[role], F.explode(F.filter("entries", _has_role(role))))
    return df.drop("entries")


# ---------------------------------------------------------------- cells


def cell_keys(bridge: DataFrame, option_cols: list[str]) -> DataFrame:
    """The cells of each combo by every choice of their options for the given roles.

    A cell may hold more options than there are roles, and one option may fill two roles,
    so one equal join on the combo and all options finds every cell that contains them.
    """
    keys = bridge.select("categorycomboid", "categoryoptioncomboid", F.array_distinct("categoryoptionids").alias("_opts")).distinct()
    for col in option_cols:
        keys = keys.withColumn(f"_key_{col}", F.explode("_opts"))
    return keys.drop("_opts").distinct()


def resolve_cells(df: DataFrame, combo: str, option_cols: list[str], keys: DataFrame) -> DataFrame:
    """Add ``categoryoptioncomboid`` for every cell of the combo containing all options."""
    same = [df[combo] == keys["categorycomboid"], *(df[c] == k for c, k in zip(option_cols, [keys[k] for k in keys.columns if k.startswith("_key_")]))]
    return df.join(keys, reduce(lambda a, b: a & b, same)).select(*[df[c] for c in df.columns], keys["categoryoptioncomboid"])


def cell_bridge_for(tables: Tables, cfg: Config, spec: CubeSpec) -> DataFrame:
    if spec.combo == "sample_combo":
        return xw.cell_bridge(tables, only_combo=cfg.sample_combo_id)
    return xw.cell_bridge(tables, exclude_combo=cfg.sample_combo_id if spec.exclude_sample_combo else None)


def cell_lookup(tables: Tables, cfg: Config, spec: CubeSpec) -> DataFrame:
    return bounded_broadcast(cell_keys(cell_bridge_for(tables, cfg, spec), _option_order(spec)), cfg.max_broadcast_rows)


def _option_order(spec: CubeSpec) -> list[str]:
    order = []
    if spec.result:
        order.append("result")
    if spec.sample:
        order.append("sample")
    if spec.ward:
        order.append("ward")
    return order


# ---------------------------------------------------------------- periods


def periods_for(tables: Tables, cfg: Config, monthly_only: bool = False) -> DataFrame:
    """(startdate, enddate, periodid) of periods of any type, or of the publishing type."""
    p = tables.period
    if monthly_only:
        types = tables.periodtype.filter(F.col("name") == F.lit(cfg.period_type)).select("periodtypeid")
        p = p.join(types, "periodtypeid", "left_semi")
    return p.select("startdate", "enddate", "periodid")


def period_lookup(tables: Tables, cfg: Config, monthly_only: bool = False) -> DataFrame:
    return bounded_broadcast(periods_for(tables, cfg, monthly_only), cfg.max_broadcast_rows)


def attach_periods(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Left join periods on both month bounds; a month with two periods gives two rows."""
    return counts.join(periods, ["startdate", "enddate"], "left")


# ---------------------------------------------------------------- reports


def cube_cells(
    tables: Tables, cfg: Config, spec: CubeSpec, lookups: CubeLookups | None = None,
    event_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Weighted per-event combinations resolved to cells.

    Columns: sourceid, startdate, enddate, deid, categoryoptioncomboid, weight,
    then the requested event columns (``programstageinstanceid`` or columns of
    the event table).
    """
    lookups = lookups or build_cube_lookups(tables, cfg, spec)
    extra = tuple(c for c in event_cols if c != "programstageinstanceid")
    events = dealt(tables, event_frame(tables, extra))
    if spec.values_bounded:
        lists = per_event_sets(dealt(tables, map_values(tables.trackedentitydatavalue, lookups.values)), events)
    else:
        entries = weighted_entries(mapped_values(tables, lookups.values))
        lists = per_event_lists(entries, events, ["role", "mapped_id", "combo", "w"])
    product = explode_roles(lists, spec.roles)
    options = _option_order(spec)
    flat = product.select(
        "sourceid", "startdate", "enddate",
        F.col("target.mapped_id").alias("deid"),
        (F.col("target.combo") if spec.combo == "target" else F.lit(cfg.sample_combo_id).cast("bigint")).alias(
            "combo"
        ),
        *[F.col(f"{o}.mapped_id").alias(o) for o in options],
        reduce(lambda a, b: a * b, [F.col(f"{ROLE_NAMES[r]}.w") for r in spec.roles]).alias("weight"),
        *event_cols,
    )
    if not event_cols:
        # Summed before cells are found: what is left is bounded by sites, months and metadata, not by events.
        # Counts of cells are then summed where these rows are.
        flat = dealt(tables, flat, "sourceid", "startdate", "deid").groupBy("sourceid", "startdate", "enddate", "deid", "combo", *options).agg(F.sum("weight").alias("weight"))
    return resolve_cells(flat, "combo", options, lookups.cells).select(
        "sourceid", "startdate", "enddate", "deid", "categoryoptioncomboid", "weight", *event_cols
    )


def month_counts(tables: Tables, cfg: Config, spec: CubeSpec, lookups: CubeLookups | None = None) -> DataFrame:
    """Counts per target, site, month and cell, without periods."""
    return cube_cells(tables, cfg, spec, lookups).groupBy(
        "deid", "sourceid", "startdate", "enddate", "categoryoptioncomboid").agg(F.sum("weight").cast("bigint").alias("value"))


def cell_counts(
    tables: Tables, cfg: Config, spec: CubeSpec, monthly_periods_only: bool = False,
    lookups: CubeLookups | None = None,
) -> DataFrame:
    """Monthly counts per target, site and cell (the report schema)."""
    lookups = lookups or build_cube_lookups(tables, cfg, spec, monthly_periods_only)
    return with_periods(month_counts(tables, cfg, spec, lookups), lookups.periods)


def with_periods(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly counts in the report schema."""
    return attach_periods(counts, periods).select(
        "deid", "sourceid", "startdate", "enddate", "periodid", "categoryoptioncomboid", "value")


# ---------------------------------------------------------------- event level


def event_combinations(tables: Tables, cfg: Config, spec: CubeSpec) -> DataFrame:
    """Per-event product of raw mapped rows (one entry per distinct field/value/id).

    Columns: programstageinstanceid, sourceid, startdate, enddate, deid,
    categorycomboid, and per dimension its option id; with a result branch
    also antibiotic_dataelementid.  Rows repeat when two values map alike.
    """
    lookups = build_lookups(tables, cfg, spec)
    mapped = mapped_values(tables, lookups)
    lists = per_event_lists(mapped, dealt(tables, event_frame(tables)), ["role", "dataelementid", "mapped_id", "combo"])
    product = explode_roles(lists, spec.roles)
    cols = [
        "programstageinstanceid", "sourceid", "startdate", "enddate",
        F.col("target.mapped_id").alias("deid"), F.col("target.combo").alias("categorycomboid"),
    ]
    if spec.sample:
        cols.append(F.col("sample.mapped_id").alias("sample_optionid"))
    if spec.result:
        cols.append(F.col("result.dataelementid").alias("antibiotic_dataelementid"))
        cols.append(F.col("result.mapped_id").alias("result_optionid"))
    if spec.ward:
        cols.append(F.col("ward.mapped_id").alias("ward_optionid"))
    return product.select(*cols)


def event_combination_cells(tables: Tables, cfg: Config, spec: CubeSpec) -> DataFrame:
    """Event-level combinations, each repeated once per matching cell."""
    combos = event_combinations(tables, cfg, spec)
    names = {"result": "result_optionid", "sample": "sample_optionid", "ward": "ward_optionid"}
    options = [names[o] for o in _option_order(spec)]
    found = resolve_cells(combos.withColumnRenamed("categorycomboid", "_combo"), "_combo", options, cell_lookup(tables, cfg, spec))
    return found.withColumnRenamed("_combo", "categorycomboid")
