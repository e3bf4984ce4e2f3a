"""Algorithms on the bipartite graph with users and movies as nodes and ratings as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.model import LIKE_THRESHOLD
from cineshard.operators.components import label_connected_components
from cineshard.operators.skew import find_hot_keys, salted_join
from cineshard.reports.users import get_user_ratings
from cineshard.sources.literals import literal_frame
from cineshard.sources.scratch import saved

_NODE_COLUMNS = ("userid", "movieid")
# Steps between checkpoints form one query plan, so they reuse the shuffles of the edges.
_CHECKPOINT_INTERVAL = 10


def compute_random_walk_scores(
    ratings: DataFrame, userid: int | None, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Return ``(movieid, score)`` for a user's unrated movies reached by a random walk with restart.

    The score is the probability of being at the movie after ``steps`` steps along like edges,
    restarting at the user with probability ``restart_prob``. The graph is bipartite, so each step
    computes probability mass only for the side that the result depends on.
    """
    likes = ratings.filter(F.col("rating") > LIKE_THRESHOLD).select(*_NODE_COLUMNS)
    hot_keys = {key: find_hot_keys(likes, key) for key in _NODE_COLUMNS}
    edges = likes
    for key in _NODE_COLUMNS:
        degrees = likes.groupBy(key).agg(F.count("*").alias(f"{key}_degree"))
        edges = salted_join(edges, degrees, hot_keys[key])
    edges = saved(edges)

    def build_seed(mass: float) -> DataFrame:
        rows = [] if userid is None else [(userid, mass)]
        return literal_frame(ratings.sparkSession, rows, "userid bigint, mass double")

    def propagate(mass_df: DataFrame, source: str, target: str) -> DataFrame:
        contribution = (1 - restart_prob) * F.col("mass") / F.col(f"{source}_degree")
        return salted_join(edges, mass_df, hot_keys[source]).select(
            target, contribution.alias("mass")
        )

    def sum_by_node(contributions: DataFrame, node_col: str) -> DataFrame:
        return contributions.groupBy(node_col).agg(F.sum("mass").alias("mass"))

    if steps < 1:
        raise ValueError(f"a walk takes at least one step, not {steps}")
    # With an even step count, start from step 1, where the user has only the restart mass.
    movie_mass = sum_by_node(
        propagate(build_seed(1.0 if steps % 2 else restart_prob), *_NODE_COLUMNS),
        "movieid",
    )
    for step in range(2, steps, 2):
        user_mass = sum_by_node(
            propagate(movie_mass, "movieid", "userid").union(build_seed(restart_prob)),
            "userid",
        )
        movie_mass = sum_by_node(propagate(user_mass, *_NODE_COLUMNS), "movieid")
        if step % _CHECKPOINT_INTERVAL == 0:
            movie_mass = saved(movie_mass)
    unrated = movie_mass.join(get_user_ratings(ratings, userid), "movieid", "left_anti")
    return unrated.filter(F.col("mass") > 0).withColumnRenamed("mass", "score")


def find_movie_components(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's connected ``component`` with its movie and user counts.

    A component is identified by its smallest movie id. Each user node is first contracted into
    the user's lowest-id movie, giving a movie-only graph with the same components and at most one
    edge per rating.
    """
    edges = ratings.select(*_NODE_COLUMNS)
    anchors = saved(edges.groupBy("userid").agg(F.min("movieid").alias("anchor")))
    labels = label_connected_components(
        salted_join(edges, anchors, "userid").select("movieid", "anchor")
    )
    user_counts = anchors.groupBy(F.col("anchor").alias("movieid")).agg(
        F.count("*").alias("users")
    )
    movies = saved(
        edges.select("movieid")
        .distinct()
        .join(user_counts, "movieid", "left")
        .join(labels.withColumnRenamed("node", "movieid"), "movieid", "left")
        .select("movieid", "users", F.coalesce("label", "movieid").alias("label"))
    )
    components = movies.groupBy("label").agg(
        F.min("movieid").alias("component"),
        F.count("*").alias("movie_count"),
        F.sum("users").alias("user_count"),
    )
    return salted_join(movies.drop("users"), components, "label").drop("label")
