"""Detect changes between full table snapshots using null-safe comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_diff(
    df: DataFrame,
    key: str,
    version_col: str,
    versions: Sequence[int],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive `versions` (sorted ascending).

    The output has the later version, the key, `change_kind` and, for updates, the comma-separated
    `changed_columns`. Keys are unique within a version, so each window has at most `len(versions)`
    rows and a single shuffle compares all versions.
    """
    version_array = F.lit(list(versions)).cast(
        f"array<{df.schema[version_col].dataType.simpleString()}>"
    )
    index = F.col("_step")
    window = Window.partitionBy(key).orderBy(index)
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in compare_cols
    ]
    compared = df.withColumn(
        "_step", F.array_position(version_array, F.col(version_col)).cast("int") - 1
    ).select(
        key,
        index,
        F.lag(index).over(window).eqNullSafe(index - 1).alias("_was_there"),
        F.lead(index).over(window).eqNullSafe(index + 1).alias("_stays"),
        F.concat_ws(",", *column_diffs).alias("_differing"),
    )

    def build_change(version_index, kind, columns=None):
        return F.struct(
            F.get(version_array, version_index).alias(version_col),
            F.col(key),
            F.lit(kind).alias("change_kind"),
            F.lit(columns).cast("string").alias("changed_columns"),
        )

    in_previous = F.col("_was_there")
    changed_cols = F.col("_differing")
    changes = F.array(
        F.when(~in_previous & (index > 0), build_change(index, "insert")),
        F.when(
            in_previous & (changed_cols != ""),
            build_change(index, "update", changed_cols),
        ),
        F.when(
            ~F.col("_stays") & (index < len(versions) - 1),
            build_change(index + 1, "delete"),
        ),
    )
    return compared.select(F.inline(changes)).filter(F.col("change_kind").isNotNull())


def history_changes(
    history: DataFrame,
    snapshot: DataFrame,
    version: int,
    next_version: int | None,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the SCD Type 2 rows that a snapshot closes, opens or marks `obsolete`.

    Unchanged keys produce no rows. `history` has the key, `valid_from`, `valid_to` (null for
    current rows) and `tracked_cols`. For a late-arriving snapshot, `next_version` is the next
    version already in the history.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    next_start = F.lit(next_version).cast("int")

    def get_history_at(as_of: int, alias: str) -> DataFrame:
        active = history.filter(
            (valid_from <= as_of) & (valid_to.isNull() | (valid_to > as_of))
        )
        return active.select(
            key,
            F.struct(
                valid_from, valid_to, F.struct(*tracked_cols).alias("state")
            ).alias(alias),
        )

    def build_period(start, end, state, obsolete=False):
        fields = {
            "valid_from": start,
            "valid_to": end,
            "state": state,
            "obsolete": obsolete,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    old_row = F.col("old")
    new_state = F.col("new")
    next_row = F.col("later")
    incoming = snapshot.select(key, F.struct(*tracked_cols).alias("new"))
    compared = get_history_at(version, "old").join(incoming, key, "full")
    changed = compared.filter(~old_row.state.eqNullSafe(new_state))
    if next_version is None:
        changed = changed.withColumn(
            "later", F.lit(None).cast(changed.schema["old"].dataType)
        )
    else:
        changed = changed.join(get_history_at(next_version, "later"), key, "left")

    matches_next = next_row.state.eqNullSafe(new_state)
    periods = F.array(
        build_period(old_row.valid_from, version, old_row.state),
        build_period(
            version,
            F.when(matches_next, next_row.valid_to).otherwise(next_start),
            new_state,
        ),
        build_period(
            next_start, next_row.valid_to, next_row.state, obsolete=matches_next
        ),
    )
    return (
        changed.select(key, F.inline(periods))
        .filter(F.col("state").isNotNull())
        .select(key, "valid_from", "valid_to", "state.*", "obsolete")
    )
