"""Reports by tag. Tag ids are grouped by exact match on their content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import mean_from_totals, rating_sum
from cineshard.operators.ranking import top_per_group
from cineshard.operators.skew import salted_join
from cineshard.sources.datasets import TableProvider


def get_distinct_tag_uses(model: TableProvider) -> DataFrame:
    """Return the distinct ``(userid, movieid, content)`` rows."""
    tags_with_content = salted_join(model["tags"].drop("ts"), model["taginfo"], "tagid")
    return tags_with_content.select("userid", "movieid", "content").distinct()


def get_top_tags(model: TableProvider, top_n: int = 3) -> DataFrame:
    """Return each tagged movie's ``top_tags``, ranked by user count with ties broken by content."""
    user_counts = (
        get_distinct_tag_uses(model)
        .groupBy("movieid", "content")
        .agg(F.count("*").alias("users"))
    )
    top_tags = top_per_group(
        user_counts, "movieid", [F.desc("users"), "content"], top_n
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("place", "content")))
    return top_tags.groupBy("movieid").agg(sorted_tags["content"].alias("top_tags"))


def compute_tag_means(model: TableProvider) -> DataFrame:
    """Compute use and movie counts per tag content, and the taggers' mean rating of those movies."""
    user_ratings = model["ratings"].select("userid", "movieid", "rating")
    tag_movie_totals = (
        get_distinct_tag_uses(model)
        .join(user_ratings, ["userid", "movieid"], "left")
        .groupBy("content", "movieid")
        .agg(
            F.count("*").alias("uses"),
            F.count("rating").alias("rated"),
            rating_sum().alias("sum"),
        )
    )
    return tag_movie_totals.groupBy("content").agg(
        F.sum("uses").alias("use_count"),
        F.count("*").alias("movie_count"),
        F.sum("rated").alias("rated_count"),
        mean_from_totals(F.sum("sum"), F.sum("rated")).alias("average"),
    )
