"""Change data capture, SCD Type 2 history and as-of joins over full loads of the register.

A load consists of all `car_snapshots` rows with the same `loaded_at`. Window partitions here hold
at most one row per load, either globally or per car, so their size is bounded by the load count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.functions.basics import is_true
from revwatch.operators.enrichment import CAR_DETAILS, with_color, with_model
from revwatch.operators.joins import lookup_join
from revwatch.sources.tables import read_table, replace_table
from revwatch.sources.workspace import materialize, scratch_path

ATTRIBUTES = ("driver_id", "model_id", "color_id")


def deduplicate_register(register: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest attributes (nulls sort lowest)."""
    deduplicated = register.groupBy(*keys).agg(
        F.max(F.struct(*ATTRIBUTES)).alias("car")
    )
    return deduplicated.select(*keys, "car.*")


def build_load_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per load with `loaded_at`, `next_load` and `is_first_load`."""
    load_window = Window.orderBy("loaded_at")
    loads = snapshots.select("loaded_at").distinct()
    return materialize(
        loads.select(
            "loaded_at",
            F.lead("loaded_at").over(load_window).alias("next_load"),
            F.lag("loaded_at").over(load_window).isNull().alias("is_first_load"),
        )
    )


def _compare_adjacent_loads(snapshots: DataFrame) -> DataFrame:
    """Return each `car` per load, with `before` (previous-load value) and `stays` (in next load)."""
    deduplicated = deduplicate_register(snapshots, "car_id", "loaded_at").withColumn(
        "car", F.struct(*ATTRIBUTES)
    )
    car_window = Window.partitionBy("car_id").orderBy("loaded_at")
    in_previous_load = F.lag("next_load").over(car_window) == F.col("loaded_at")
    return lookup_join(
        deduplicated, build_load_calendar(snapshots), ["loaded_at"]
    ).withColumns(
        {
            "before": F.when(in_previous_load, F.lag("car").over(car_window)),
            "stays": is_true(
                F.lead("loaded_at").over(car_window) == F.col("next_load")
            ),
        }
    )


def fleet_load_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per car added, removed or changed by each load after the first."""
    current, previous = F.col("car"), F.col("before")

    def build_change_record(
        time_col: str, change_type: Column, old: Column, new: Column
    ) -> Column:
        attribute_cols = [
            record[name].alias(f"{prefix}_{name}")
            for name in ATTRIBUTES
            for prefix, record in (("old", old), ("new", new))
        ]
        return F.struct(
            F.col(time_col).alias("loaded_at"),
            "car_id",
            change_type.alias("change_type"),
            *attribute_cols,
        )

    upsert_record = F.when(
        ~F.col("is_first_load") & ~current.eqNullSafe(previous),
        build_change_record(
            "loaded_at",
            F.when(previous.isNull(), "added").otherwise("changed"),
            previous,
            current,
        ),
    )
    delete_record = F.when(
        F.col("next_load").isNotNull() & ~F.col("stays"),
        build_change_record(
            "next_load", F.lit("removed"), current, F.when(F.lit(False), current)
        ),
    )
    return _compare_adjacent_loads(snapshots).select(
        F.inline(F.array_compact(F.array(upsert_record, delete_record)))
    )


def fleet_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one numbered version per car and run of unchanged loads.

    A version is valid from its first load up to, but not including, the load that ends it.
    """
    is_new_version = ~F.col("car").eqNullSafe(F.col("before"))
    version = F.count_if(is_new_version).over(
        Window.partitionBy("car_id").orderBy("loaded_at")
    )
    return (
        _compare_adjacent_loads(snapshots)
        .withColumn("version", version.cast("int"))
        .groupBy("car_id", "version", *ATTRIBUTES)
        .agg(
            F.min("loaded_at").alias("valid_from"),
            F.max_by("next_load", "loaded_at").alias("valid_to"),
        )
    )


def with_load_as_of(df: DataFrame, snapshots: DataFrame, time_col: str) -> DataFrame:
    """Add `loaded_at`, the latest load at or before `time_col`.

    Avoids a range join by equi-joining on the date against the few loads in effect on each day.
    """
    calendar = build_load_calendar(snapshots)
    last_load_day = F.lit(
        calendar.agg(F.max("loaded_at").cast("date")).first()[0]
    ).cast("date")
    load_day, next_load_day = (
        F.col(name).cast("date") for name in ("loaded_at", "next_load")
    )
    days = F.sequence(load_day, F.coalesce(next_load_day, load_day))
    loads_by_day = (
        calendar.select("loaded_at", F.explode(days).alias("day"))
        .groupBy("day")
        .agg(F.collect_list("loaded_at").alias("loads"))
    )
    df_with_day = df.withColumn(
        "day", F.least(F.col(time_col).cast("date"), last_load_day)
    )
    effective_load = F.array_max(
        F.filter("loads", lambda load: load <= F.col(time_col))
    )
    joined = lookup_join(df_with_day, loads_by_day, ["day"])
    return joined.withColumn("loaded_at", effective_load).drop("day", "loads")


def with_registered_driver(
    df: DataFrame, snapshots: DataFrame, time_col: str
) -> DataFrame:
    """Add the `driver_id` registered for `car_id` as of `time_col`."""
    join_keys = ["car_id", "loaded_at"]
    drivers = snapshots.groupBy(*join_keys).agg(F.max("driver_id").alias("driver_id"))
    return lookup_join(
        with_load_as_of(df, snapshots, time_col), drivers, join_keys
    ).drop("loaded_at")


def enrich_as_of(
    readings: DataFrame,
    snapshots: DataFrame,
    car_models: DataFrame,
    car_colors: DataFrame,
) -> DataFrame:
    """Enrich readings with car details as of `event_time`, with no fallback to older loads."""
    deduplicated = deduplicate_register(snapshots, "car_id", "loaded_at")
    details = (
        with_color(with_model(deduplicated, car_models), car_colors)
        .withColumn("driver_id", F.col("driver_id").cast("string"))
        .select("car_id", "loaded_at", *CAR_DETAILS)
    )
    readings_with_load = with_load_as_of(readings, snapshots, "event_time")
    return lookup_join(readings_with_load, details, ["car_id", "loaded_at"])


def run_fleet_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed cars from the register loads."""
    return fleet_load_changes(read_table(spark, data_dir, "car_snapshots"))


def run_fleet_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each car's driver, model and colour."""
    history = fleet_history(read_table(spark, data_dir, "car_snapshots"))
    return replace_table(history, output or scratch_path(spark, "fleet-history"))


def run_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading from the register as of the reading's event time."""
    return enrich_as_of(
        read_table(spark, data_dir, "readings").select(
            "reading_id", "car_id", "event_time"
        ),
        read_table(spark, data_dir, "car_snapshots"),
        read_table(spark, data_dir, "car_models"),
        read_table(spark, data_dir, "car_colors"),
    )
