"""County classification and the versioned territory dimension.

Unit metadata is fetched several times. Each fetch classifies its counties
(parent names, subregion code, city or rural); the territory dimension
keeps a type-2 history of the tracked attributes across fetches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.functions.constants import CALENDAR_START, DEFAULT_AS_OF
from metraz.functions.expressions import capitalize_first, county_type, normalized_text, subregion_code, voivodeship_code
from metraz.operators.keys import extend_keys, number_rows
from metraz.operators.merge import scd2_merge
from metraz.sources.tables import new_run_dir, overwrite_table, read_table

TRACKED = ["unit_name", "voivodeship", "subregion_name", "county_type"]
DIM_COLUMNS = ["territory_sk", "teryt_code", "unit_name", "level_name", "voivodeship",
               "subregion_code", "subregion_name", "county_type", "valid_from", "valid_to", "is_current"]
CLASSIFICATION_COLUMNS = ["teryt_code", "name", "voivodeship", "subregion_code", "subregion_name", "county_type"]


def classify_fetches(units: DataFrame) -> DataFrame:
    """Classify the counties of every fetch at once.

    One row per fetch and distinct county code, exact repeats collapsed.
    Parents are matched within the same fetch by code prefix: the
    voivodeship on characters 3-4, the subregion on characters 1-7.
    Parent names are capitalised; a missing parent gives null. A county is
    a city when its characters 8-9 are at least 61.
    """
    distinct_units = units.select("fetched_on", "unit_id", "name", "level").distinct()
    counties = (distinct_units.filter(F.col("level") == 5)
                .groupBy("fetched_on", "unit_id").agg(F.max("name").alias("name")))
    voivodeships = (distinct_units.filter(F.col("level") == 2)
                    .groupBy("fetched_on", voivodeship_code("unit_id").alias("__v"))
                    .agg(F.max("name").alias("__vname")))
    subregions = (distinct_units.filter(F.col("level") == 4)
                  .groupBy("fetched_on", subregion_code("unit_id").alias("__s"))
                  .agg(F.max("name").alias("__sname")))
    keyed = (counties
             .withColumn("__v", voivodeship_code("unit_id"))
             .withColumn("__s", subregion_code("unit_id")))
    return (keyed
            .join(voivodeships, ["fetched_on", "__v"], "left")
            .join(subregions, ["fetched_on", "__s"], "left")
            .select(
                "fetched_on",
                F.col("unit_id").alias("teryt_code"),
                "name",
                capitalize_first("__vname").alias("voivodeship"),
                F.col("__s").alias("subregion_code"),
                capitalize_first("__sname").alias("subregion_name"),
                county_type("unit_id").alias("county_type")))


def classify_counties(units: DataFrame, fetch_date: dt.date | str | None = None) -> DataFrame:
    """County classification from one fetch, by default the latest."""
    fetch = _fetch_date(units, fetch_date, latest=True)
    return (classify_fetches(units.filter(F.col("fetched_on") == fetch))
            .select(*CLASSIFICATION_COLUMNS))


def _fetch_date(units: DataFrame, fetch_date, latest: bool) -> Column:
    if fetch_date is not None:
        return F.lit(fetch_date).cast("date")
    agg = F.max("fetched_on") if latest else F.min("fetched_on")
    # A one-row scalar subquery: the planner evaluates it once.
    return F.lit(units.agg(agg).first()[0])


def first_load(classified: DataFrame) -> DataFrame:
    """Initial dimension: keys in code order, all rows current from the calendar start."""
    rows = classified.select(
        "teryt_code",
        F.col("name").alias("unit_name"),
        F.lit("county").alias("level_name"),
        "voivodeship", "subregion_code", "subregion_name", "county_type",
        F.lit(CALENDAR_START).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return number_rows(rows, [F.col("teryt_code")], "territory_sk").select(*DIM_COLUMNS)


def build_territory_dimension(units: DataFrame) -> DataFrame:
    """First load of the territory dimension from the earliest fetch."""
    return first_load(classify_counties(units, _fetch_date(units, None, latest=False)))


def merge_classification(dim: DataFrame, classified: DataFrame, as_of: Column) -> DataFrame:
    """One type-2 merge of a county classification into the territory dimension."""
    source = classified.select(
        "teryt_code", F.col("name").alias("unit_name"),
        "voivodeship", "subregion_code", "subregion_name", "county_type")
    merged = scd2_merge(
        dim, source, key="teryt_code", tracked=TRACKED,
        copied=["unit_name", "voivodeship", "subregion_code", "subregion_name", "county_type"],
        as_of=as_of, surrogate="territory_sk",
        constants={"level_name": F.lit("county")})
    return merged.select(*DIM_COLUMNS)


def merge_territory_dimension(units: DataFrame) -> DataFrame:
    """Merge the latest fetch into the first load of the earliest fetch."""
    latest = _fetch_date(units, None, latest=True)
    return merge_classification(build_territory_dimension(units), classify_counties(units, latest), latest)


def versions_of(appearances: DataFrame) -> DataFrame:
    """Versions from the classified appearances of codes in all fetches, without keys.

    A version opens for a code when the code is new, or when a tracked attribute
    (null as empty, trailing spaces ignored) differs from its previous
    appearance. Those of the fetch in column ``first_fetch`` are valid from the
    start of the calendar. Column ``fetched_on`` tells which fetch opened it.
    """
    by_code = Window.partitionBy("teryt_code").orderBy("fetched_on")
    opened = (appearances.withColumn("__norm", tracked_text())
              .withColumn("__prev", F.lag("__norm").over(by_code))
              .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("__norm"))))
    start = F.when(F.col("fetched_on") == F.col("first_fetch"), F.lit(CALENDAR_START).cast("date")).otherwise(F.col("fetched_on"))
    return (opened.withColumn("valid_from", start)
            .withColumn("valid_to", F.lead("fetched_on").over(by_code))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumn("level_name", F.lit("county"))
            .drop("__norm", "__prev", "first_fetch"))


def tracked_text() -> Column:
    """The tracked attributes as one text that is equal where a merge sees no change."""
    return F.concat_ws("\u0000", *[normalized_text(t) for t in TRACKED])


def fetches(units: DataFrame) -> DataFrame:
    """Every county of every fetch as :func:`versions_of` takes them; the one-row side is the date of the first fetch."""
    classified = classify_fetches(units).withColumnRenamed("name", "unit_name")
    return classified.crossJoin(F.broadcast(units.filter(F.col("level") == 5).agg(F.min("fetched_on").alias("first_fetch"))))


def territory_history(units: DataFrame) -> DataFrame:
    """Full version history: every fetch merged in date order, computed in one pass.

    A merge opens a version for a code when the code is new, or when a
    tracked attribute differs from the code's current version. Codes missing
    from a fetch stay current, and an unchanged appearance keeps the version,
    so a version starts exactly where a code's attributes differ from its
    previous appearance. Keys follow the merge order: fetch date, then code.
    This gives the same table as repeating :func:`merge_classification` fetch
    by fetch, without a driver-side loop.
    """
    keyed = number_rows(versions_of(fetches(units)), [F.col("fetched_on"), F.col("teryt_code")], "territory_sk")
    return keyed.select(*DIM_COLUMNS)


def extend_history(history: DataFrame, units: DataFrame) -> DataFrame:
    """Merge fetches that are newer than all in ``history`` into it, in date order and one pass.

    The current versions count as the codes' previous appearance. New versions
    are keyed after the largest key, by date and code, and close the current
    ones; all other rows stay as they are. An empty history starts with the
    first of the fetches.
    """
    known = current_territory(history).select(
        F.col("valid_from").alias("fetched_on"), *[c for c in DIM_COLUMNS if c in (*TRACKED, "teryt_code", "subregion_code")],
        F.lit(None).cast("date").alias("first_fetch"), F.lit(True).alias("known"))
    empty = history.limit(1).agg((F.count(F.lit(1)) == 0).alias("__empty"))
    new = (fetches(units).crossJoin(F.broadcast(empty)).withColumn("first_fetch", F.when(F.col("__empty"), F.col("first_fetch")))
           .drop("__empty").withColumn("known", F.lit(False)))
    versions = versions_of(known.unionByName(new)).checkpoint()
    closed = versions.filter("known and not is_current").select("teryt_code", F.col("valid_to").alias("__to"), F.lit(True).alias("is_current"))
    kept = (history.join(closed, ["teryt_code", "is_current"], "left")
            .withColumn("valid_to", F.coalesce("valid_to", "__to"))
            .withColumn("is_current", F.col("is_current") & F.col("__to").isNull()))
    added = extend_keys(versions.filter("not known"), history, [F.col("fetched_on"), F.col("teryt_code")], "territory_sk")
    return kept.select(*DIM_COLUMNS).unionByName(added.select(*DIM_COLUMNS))


def insert_fetch(history: DataFrame, units: DataFrame, late: dt.date | str) -> DataFrame:
    """Put a fetch that arrives late into its place in ``history``.

    ``units`` holds all fetches, the late one too. Versions are divided, start
    earlier or vanish as if the fetch had been merged on its own date. Only codes
    that the fetch shows different from the version valid on that day are worked
    out anew, from their appearances in all fetches; the first fetch of all
    concerns every code, as its versions are valid from the start of the calendar.

    A current version keeps the key of the code's current version before, unless
    a tracked attribute differs. Other versions keep their key where attributes
    and start are the same; the rest get new keys. Inserting a fetch twice
    changes nothing.
    """
    day = F.lit(late).cast("date")
    valid = territory_as_of(history, late).select("teryt_code", tracked_text().alias("__was"))
    shown = fetches(units.filter(F.col("fetched_on") == day)).select("teryt_code", tracked_text().alias("__is"))
    differing = (shown.join(valid, "teryt_code", "left").filter(~F.col("__is").eqNullSafe(F.col("__was")))
                 .select("teryt_code"))
    everything = fetches(units)
    touched = (differing.unionByName(everything.filter(F.col("first_fetch") == day).select("teryt_code")).distinct()
               .withColumn("__touched", F.lit(True)).checkpoint())
    versions = versions_of(everything.join(touched.select("teryt_code"), "teryt_code", "left_semi")).drop("fetched_on")

    marked = history.join(touched, "teryt_code", "left")
    before = marked.filter("__touched").withColumn("__text", tracked_text())
    now = before.filter("is_current").select("teryt_code", F.col("__text").alias("__now"), F.col("territory_sk").alias("__now_sk"))
    same = before.select("teryt_code", "valid_from", F.col("__text").alias("__then"), F.col("territory_sk").alias("__then_sk"))
    text = tracked_text()
    by_code = Window.partitionBy("teryt_code")
    found = (versions.join(now, "teryt_code", "left").join(same, ["teryt_code", "valid_from"], "left")
             .withColumn("__kept", F.when(F.col("is_current") & (text == F.col("__now")), F.col("__now_sk")))
             .withColumn("__taken", F.max("__kept").over(by_code))
             .withColumn("territory_sk", F.coalesce("__kept", F.when(
                 (text == F.col("__then")) & ~F.col("__then_sk").eqNullSafe(F.col("__taken")), F.col("__then_sk")))).checkpoint())
    added = extend_keys(found.filter("territory_sk is null").drop("territory_sk"), history,
                        [F.col("valid_from"), F.col("teryt_code")], "territory_sk")
    return (marked.filter("__touched is null").select(*DIM_COLUMNS)
            .unionByName(found.filter("territory_sk is not null").select(*DIM_COLUMNS)).unionByName(added.select(*DIM_COLUMNS)))


def current_territory(history: DataFrame) -> DataFrame:
    """The current version of every code."""
    return history.filter(F.col("is_current"))


def territory_as_of(history: DataFrame, day: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Versions valid on ``day``: from on or before it, to null or after it."""
    d = F.lit(day).cast("date")
    return history.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def territory_changes(history: DataFrame) -> DataFrame:
    """Per county and change date, each tracked attribute that changed, with old and new value.

    Compares every version with the code's previous version (a lag over
    the code's few versions); attributes equal once nulls count as empty
    and trailing spaces are removed are not reported.
    """
    by_code = Window.partitionBy("teryt_code").orderBy("valid_from", "territory_sk")
    prev = history
    for c in TRACKED:
        prev = prev.withColumn(f"__prev_{c}", F.lag(c).over(by_code))
    prev = prev.withColumn("__has_prev", F.lag("territory_sk").over(by_code).isNotNull())
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"__prev_{c}").alias("old_value"),
                               F.col(c).alias("new_value")) for c in TRACKED])
    return (prev.filter(F.col("__has_prev"))
            .select("teryt_code", F.col("valid_from").alias("changed_on"), F.inline(pairs))
            .filter(normalized_text("old_value") != normalized_text("new_value")))


# Jobs over the source tables.

def classify_counties_job(spark: SparkSession, root: str, fetch_date=None) -> DataFrame:
    return classify_counties(read_table(spark, root, "admin_units"), fetch_date)


def build_territory_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return build_territory_dimension(read_table(spark, root, "admin_units"))


def merge_territory_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_territory_dimension(read_table(spark, root, "admin_units"))
    return overwrite_table(merged, new_run_dir(spark, "territory"))


def territory_history_job(spark: SparkSession, root: str) -> DataFrame:
    return overwrite_table(territory_history(read_table(spark, root, "admin_units")), new_run_dir(spark, "territory"))


def merge_late_fetch_job(spark: SparkSession, root: str, late: dt.date | str | None = None) -> DataFrame:
    """The history after a fetch that arrived last, by default the second-latest one, written as a table."""
    units = read_table(spark, root, "admin_units")
    if late is None:  # a fetch date is one of few, however many units it has
        dates = units.select("fetched_on").distinct().orderBy(F.desc("fetched_on")).limit(2).collect()
        late = dates[-1][0] if dates else None
    run = new_run_dir(spark, "territory-late")
    history = overwrite_table(territory_history(units.filter(~F.col("fetched_on").eqNullSafe(F.lit(late).cast("date")))), f"{run}/before")
    return overwrite_table(insert_fetch(history, units, late), f"{run}/after")


def territory_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return territory_changes(territory_history(read_table(spark, root, "admin_units")))


def territory_as_of_job(spark: SparkSession, root: str, day: str = DEFAULT_AS_OF) -> DataFrame:
    return territory_as_of(territory_history(read_table(spark, root, "admin_units")), day)
