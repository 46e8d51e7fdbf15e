"""A persistent claims register that upserts deliveries of new and corrected claims."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.register import (
    HAS_CLAIM_NUMBER,
    combine_versions,
    get_latest_versions,
)
from claimloom.plans.vocabulary import REGISTER_KEY
from claimloom.sources.batches import BatchLog, UpsertTable
from claimloom.sources.schemas import (
    BIGINT,
    CLAIM_REGISTER,
    make_schema,
    get_column_types,
)
from claimloom.sources.storage import scratch_scope
from claimloom.sources.tables import require_columns


class ClaimRegister:
    """Stores the latest version of every claim in ``folder``. Concurrent writers are not supported.

    A delivery's new rows are first appended to ``received``. They are then upserted into ``claims``,
    or written to ``quarantine`` if they have no claim number. Rows are identified by ``row_no``, so
    deliveries may overlap, be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        versioned_schema = make_schema(
            **get_column_types(CLAIM_REGISTER), versions=BIGINT
        )
        self._received = BatchLog(spark, f"{folder}/received", CLAIM_REGISTER)
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", CLAIM_REGISTER)
        self._claims = UpsertTable(
            spark, f"{folder}/claims", versioned_schema, REGISTER_KEY
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert the delivery's claims, after completing any interrupted merge."""
        require_columns("delivery", delivery.schema, CLAIM_REGISTER)
        new_batch_id = len(self._received.finished())
        with scratch_scope():
            self._received.append_unseen(new_batch_id, delivery, ["row_no"])
            for batch_id in range(self._claims.last_batch() + 1, new_batch_id + 1):
                batch_df = self._received.read([batch_id])
                self._quarantine.append(
                    batch_id, batch_df.filter(f"NOT {HAS_CLAIM_NUMBER}")
                )
                self._claims.merge(
                    batch_id, get_latest_versions(batch_df), combine_versions
                )

    def claims(self) -> DataFrame:
        """Return one row per claim as of the last completed merge, with the number of ``versions`` received."""
        return self._claims.read()

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having neither a member number nor a benefit id."""
        return self._quarantine.read()
