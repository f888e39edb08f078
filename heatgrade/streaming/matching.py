"""Join the reading and inspection streams, which devices upload separately.

Spark's stream-stream join would send every row through the state store, could not split a skewed
inspection with many steps, and would drop rows behind its watermark. Instead, each micro-batch
uses a regular batch join, and only rows recent enough to match a future row are buffered in a
separate table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.operators.joins import union_all
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import load, store
from heatgrade.streaming.runner import StreamOutput, read_inbox_batch, read_inbox_stream

SCHEMA = """
    step_id string, inspection_id string, equipment_id string, inspector_id bigint,
    t_observed decimal(9,3), matched_at timestamp_ntz"""

_INPUT_TABLES = ("inspection_step", "inspection")
_MATCHED_STEPS_TABLE = "matched_steps"


@job
def stream_step_inspection_match(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 24,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Append to `matched_steps` each step synced within `within_hours` of its inspection.

    Soft-deleted rows are excluded, and either side may arrive first. Files arriving in `synced_at`
    order are cheapest, because a buffered row is evicted once both streams have advanced past its
    join window. An out-of-order batch re-reads evicted rows from the inbox, so the result is the
    same as long as the files are retained there.
    """
    inbox_dir, output = inbox_dir or data_dir, StreamOutput(spark, output_dir)
    uploads = _union_join_sides(
        *(
            read_inbox_stream(spark, inbox_dir, name, files_per_batch)
            for name in _INPUT_TABLES
        )
    )
    output.for_each_batch(
        uploads,
        _MATCHED_STEPS_TABLE,
        _IncrementalJoiner(inbox_dir, output, within_hours).match_batch,
    )
    return output.read(_MATCHED_STEPS_TABLE, SCHEMA)


def _union_join_sides(steps: DataFrame, inspections: DataFrame) -> DataFrame:
    sides = [
        steps.filter(is_not_deleted() & all_not_null("inspection_id")).selectExpr(
            "true AS is_step", "synced_at", "inspection_id", "id", "t_observed"
        ),
        inspections.filter(is_not_deleted()).selectExpr(
            "false AS is_step",
            "synced_at",
            "id AS inspection_id",
            "equipment_id",
            "inspector_id",
        ),
    ]
    return union_all(sides)


@dataclass(frozen=True)
class _IncrementalJoiner:
    inbox_dir: str
    output: StreamOutput
    within_hours: int

    def match_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write the micro-batch's new matches and the updated join buffer.

        The buffer alternates between two directories, so a batch retried after a failure still
        has its input intact.
        """
        new_df = materialize(batch_df)
        output_dir = self.output.folder
        buffered_df = new_df.limit(0)
        if batch_no > 0:
            buffered_df = load(
                new_df.sparkSession,
                f"{output_dir}/waiting/{(batch_no - 1) % 2}",
                new_df.schema,
            )

        evicted_df = self._forgotten_partners(new_df, buffered_df)
        if evicted_df is None:
            matches = self._pairs(new_df, buffered_df)
        else:
            # The inbox also contains rows from later batches, which must not re-emit these matches.
            existing_matches = self.output.read(
                _MATCHED_STEPS_TABLE, SCHEMA, before_batch=batch_no
            )
            candidates = self._pairs(
                new_df, buffered_df.unionByName(evicted_df)
            ).distinct()
            recent_matches = existing_matches.filter(
                F.col("matched_at") >= new_df.agg(F.min("synced_at")).scalar()
            )
            matches = candidates.join(recent_matches, "step_id", "left_anti")
        self.output.append(matches, _MATCHED_STEPS_TABLE, batch_no)

        combined_df = buffered_df.unionByName(new_df)
        is_expired = F.col("synced_at") < self._horizon(combined_df)
        store(
            combined_df.filter(~is_expired.eqNullSafe(True)),
            output_dir,
            f"waiting/{batch_no % 2}",
        )

    @property
    def _patience(self) -> Column:
        return F.make_dt_interval(hours=F.lit(self.within_hours))

    def _horizon(self, df: DataFrame) -> Column:
        """Return the watermark for evicting buffered rows; null until both streams have data."""
        latest_per_stream = df.groupBy("is_step").agg(
            F.max("synced_at").alias("latest")
        )
        return latest_per_stream.agg(
            F.when(F.count("*") == 2, F.min("latest") - self._patience)
        ).scalar()

    def _forgotten_partners(
        self, new_df: DataFrame, buffered_df: DataFrame
    ) -> DataFrame | None:
        """Return inbox rows behind the watermark that new rows may match, or None if none can."""
        lower_bound = F.min("synced_at") - self._patience
        upper_bound = F.max("synced_at") + self._patience
        late_df = new_df.filter(
            F.col("synced_at") - self._patience < self._horizon(buffered_df)
        )
        bounds = late_df.agg(
            lower_bound.cast("string"), upper_bound.cast("string")
        ).first()
        if bounds[0] is None:
            return None
        inbox_df = _union_join_sides(
            *(
                read_inbox_batch(new_df.sparkSession, self.inbox_dir, name)
                for name in _INPUT_TABLES
            )
        )
        is_in_range = F.col("synced_at").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        is_expired = F.col("synced_at") < self._horizon(buffered_df)
        return inbox_df.filter(is_in_range & is_expired).join(
            late_df, "inspection_id", "left_semi"
        )

    def _pairs(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the step-inspection matches in which at least one side is new."""
        combined_df = union_all([new_df.withColumn("is_new", F.lit(True)), existing_df])
        time_diff = F.abs(F.col("step.synced_at") - F.col("visit.synced_at"))
        return (
            combined_df.filter("is_step")
            .alias("step")
            .join(combined_df.filter("NOT is_step").alias("visit"), "inspection_id")
            .filter(
                F.expr("step.is_new OR visit.is_new") & (time_diff <= self._patience)
            )
            .selectExpr(
                "step.id AS step_id",
                "inspection_id",
                "visit.equipment_id",
                "visit.inspector_id",
                "step.t_observed",
                "greatest(step.synced_at, visit.synced_at) AS matched_at",
            )
        )
