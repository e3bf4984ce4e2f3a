"""Streaming jobs that score incoming ratings and update the recommender incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cineshard.learning.neighbour_recommender import NeighbourRecommender
from cineshard.operators.skew import salted_join
from cineshard.recommend.corating import rating_tenths
from cineshard.recommend.mean_similarity import compute_movie_means, score_rows
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.session import default_settings
from cineshard.sources.keyed import KeyedTable, RepeatedLookup, newest
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming.batches import start_batches
from cineshard.streaming.ingest import usable_ratings

SCORED_TABLE = "scored_ratings"

_RATING_KEY = ["userid", "movieid"]
# Above this ratio of batch rows to stored ratings, a batch affects most users. Filtering the
# history to those users would then shuffle more data than it saves.
_WIDE_BATCH_SHARE = 0.05
# Without this, shuffle files from completed steps stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def start_scoring(
    stream_df: DataFrame,
    ratings_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming rows that ``ratings_df`` can predict and append them to ``scored_ratings``."""
    scored_table = warehouse.table(SCORED_TABLE)
    means_df = saved(compute_movie_means(aggregate_movie_totals(ratings_df)))
    history_lookup = RepeatedLookup(ratings_df, "userid")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        scored_table.append(
            score_rows(batch_df, history_lookup.near(batch_df), means_df), batch
        )

    return start_batches(
        stream_df.select("seq", *_RATING_KEY),
        warehouse,
        "score_ratings",
        process_batch,
        interval,
    )


class LiveRecommender:
    """A ``NeighbourRecommender`` and the full rating history, stored in one warehouse.

    After each batch the model matches one retrained on all ratings so far. A single rating can
    change many users' recommendations, so they are computed on read rather than materialized.
    """

    def __init__(self, warehouse: Warehouse):
        self.store = warehouse
        self.model = NeighbourRecommender(warehouse)
        keep_latest = newest(_RATING_KEY, ["ts", "seq"])
        self.history = KeyedTable(
            warehouse.table("rating_history"), ["userid"], keep_latest
        )

    def train_once(self, ratings_df: DataFrame) -> None:
        """Train the model and initialize the rating history, unless the history already exists."""
        if self.history.table.exists():
            return
        null_seq = F.lit(None).cast("bigint").alias("seq")
        with default_settings(self.store.spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
            self.store.spark
        ):
            NeighbourRecommender.train(ratings_df, self.store)
            self.history.replace(
                ratings_df.select(*_RATING_KEY, rating_tenths(), "ts", null_seq)
            )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Update the model from the stream, using the latest rating per user and movie."""
        epoch_seconds = F.unix_seconds("rated_at").alias("ts")
        valid_df = usable_ratings(stream_df).select(
            *_RATING_KEY, rating_tenths(), epoch_seconds, "seq"
        )
        with default_settings(stream_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return start_batches(
                valid_df, self.store, "update_recommender", self._update, interval
            )

    def recommendations(self, users_df: DataFrame | None = None) -> DataFrame:
        """Return ``(userid, place, movieid, score)`` as of the last batch, for all or given users."""
        return self.model.recommend(
            self.history.read() if users_df is None else self._known(users_df)
        )

    def _known(self, users_df: DataFrame) -> DataFrame:
        """Return the given users' stored ratings, scanning only their buckets."""
        users_df = saved(users_df.select("userid").distinct())
        return salted_join(
            self.history.read_near(users_df), users_df, "userid", "left_semi"
        )

    def _update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply a batch. The history is upserted last, so a retry computes the same changes."""
        if self.history.table.holds(batch):
            return
        with default_settings(self.store.spark, _SHUFFLE_CLEANUP_CONF):
            self._absorb(batch_df, batch)
            self.history.merge(batch_df, batch)

    def _absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        history_df = self.history.read()
        is_large_batch = batch_df.count() > _WIDE_BATCH_SHARE * history_df.count()
        changes_df = saved(
            (history_df if is_large_batch else self._known(batch_df))
            .withColumn("old", F.col("tenths"))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_RATING_KEY)
            .agg(
                F.max("old").alias("old"),
                F.max_by("tenths", F.struct("ts", "seq")).alias("new"),
            )
            .filter(~F.col("new").eqNullSafe(F.col("old")))
        )

        def read_affected_history(movies_df: DataFrame) -> DataFrame:
            raters_df = salted_join(history_df, movies_df, "movieid", "left_semi")
            return self._known(
                raters_df.select("userid").union(changes_df.select("userid"))
            )

        def get_updated_ratings(movies_df: DataFrame) -> DataFrame:
            stored_df = (
                history_df if is_large_batch else read_affected_history(movies_df)
            )
            unchanged_df = stored_df.join(changes_df, _RATING_KEY, "left_anti").select(
                *_RATING_KEY, "tenths"
            )
            return saved(unchanged_df.union(changes_df.select(*_RATING_KEY, "new")))

        self.model.absorb(changes_df, get_updated_ratings, batch)
