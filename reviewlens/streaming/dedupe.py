"""First deliveries of each turn, as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.dedupe import first_per_key
from reviewlens.schemas import DIALOG_TURN
from reviewlens.streaming.corrected import CorrectedTable
from reviewlens.streaming.source import run_to_end

# Turn ids that share a bucket. A micro-batch of a log with rising ids touches few buckets.
IDS_PER_BUCKET = 500_000


def earliest(deliveries: DataFrame) -> DataFrame:
    """The delivery of each turn with the smallest ``received_at``."""
    return first_per_key(deliveries, ["turn_id"], [F.col("received_at")])


def _table(spark: SparkSession, folder: str, ids_per_bucket: int) -> CorrectedTable:
    return CorrectedTable(spark, folder, DIALOG_TURN, F.floor(F.col("turn_id") / ids_per_bucket))


def stream_dedupe_turns(
    turns: DataFrame, folder: str, checkpoint: str, ids_per_bucket: int = IDS_PER_BUCKET
) -> StreamingQuery:
    """Keep the first delivery of every turn in ``folder``, to be read by ``read_turns``.

    The first delivery is the one with the smallest ``received_at``, in whatever order the files
    of the log come: a delivery that turns out to be earlier replaces the one kept so far. The
    table itself remembers the turns, so there is no other state that grows.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, folder, ids_per_bucket)
        table.merge(batch_id, earliest(batch), earliest)

    return run_to_end(turns.writeStream.foreachBatch(keep), checkpoint)


def read_turns(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of every turn seen so far by ``stream_dedupe_turns``."""
    return _table(spark, folder, IDS_PER_BUCKET).read()
