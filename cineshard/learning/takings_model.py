"""A ridge regression that predicts a movie's box office revenue from its ratings and genres."""

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.model import MAX_RATING
from cineshard.operators.skew import salted_join
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.sources.datasets import TableProvider
from cineshard.sources.literals import literal_frame
from cineshard.sources.tables import Table

NUMERIC_FEATURES = ("log_rating_count", "is_unrated", "damped_mean")

# Smooth each movie's mean with this many pseudo-ratings at the midpoint of the scale.
_PRIOR_RATING_COUNT = 2
_ALL_GENRES = 2**31 - 1


def movie_features(model: TableProvider) -> DataFrame:
    """Return ``(movieid, features)`` per movie: ``NUMERIC_FEATURES`` plus ``genres``, named by id."""
    genre = F.concat(F.lit("genre_"), F.col("genreid").cast("string"))
    genres = (
        model["hasagenre"].groupBy("movieid").agg(F.collect_set(genre).alias("genres"))
    )
    rating_count = F.coalesce("rating_count", F.lit(0))
    rating_sum = F.coalesce(F.col("rating_sum").cast("double"), F.lit(0.0))
    damped_mean = (rating_sum + _PRIOR_RATING_COUNT * MAX_RATING / 2) / (
        rating_count + _PRIOR_RATING_COUNT
    )
    features = F.struct(
        F.log1p(rating_count).alias("log_rating_count"),
        (rating_count == 0).cast("double").alias("is_unrated"),
        damped_mean.alias("damped_mean"),
        F.coalesce("genres", F.array()).alias("genres"),
    )
    return (
        model["movies"]
        .join(aggregate_movie_totals(model["ratings"]), "movieid", "left")
        .join(genres, "movieid", "left")
        .select("movieid", features.alias("features"))
    )


class TakingsModel:
    """A model persisted as weights for the intercept, numeric features and genres seen in training."""

    def __init__(self, table: Table):
        self.table = table

    @classmethod
    def train(cls, examples: DataFrame, label_col: str, table: Table) -> "TakingsModel":
        """Regress ``label_col`` on ``features``, encoded as sparse vectors, and overwrite ``table``.

        Constant labels produce an intercept-only model.
        """
        df = examples.select(label_col, "features.*")
        input_cols = [*NUMERIC_FEATURES]
        feature_names = [*NUMERIC_FEATURES]
        min_label, max_label, max_genres = df.agg(
            F.min(label_col), F.max(label_col), F.max(F.size("genres"))
        ).first()
        weights = [min_label or 0.0] + [0.0] * len(NUMERIC_FEATURES)
        if min_label != max_label:
            if max_genres:
                vectorizer = CountVectorizer(
                    inputCol="genres", outputCol="flags", vocabSize=_ALL_GENRES
                )
                encoder = vectorizer.fit(df)
                df = encoder.transform(df)
                input_cols = [*input_cols, "flags"]
                feature_names = feature_names + encoder.vocabulary
            vectors = VectorAssembler(
                inputCols=input_cols, outputCol="features"
            ).transform(df)
            lr_model = LinearRegression(labelCol=label_col, regParam=0.01).fit(vectors)
            weights = [lr_model.intercept, *map(float, lr_model.coefficients.toArray())]
        feature_weights = list(zip(["intercept", *feature_names], weights))
        table.replace(
            literal_frame(table.spark, feature_weights, "feature string, weight double")
        )
        return cls(table)

    def predict(self, movies: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction``. Genres not seen in training are ignored."""
        weights_df = self.table.read()
        weights = dict(
            weights_df.filter(
                F.col("feature").isin("intercept", *NUMERIC_FEATURES)
            ).collect()
        )
        genre_links = movies.select(
            "movieid", F.explode("features.genres").alias("feature")
        ).distinct()
        genre_scores = (
            salted_join(genre_links, weights_df, "feature")
            .groupBy("movieid")
            .sum("weight")
        )
        terms = (F.col("features")[name] * weights[name] for name in NUMERIC_FEATURES)
        prediction = sum(terms, F.zeroifnull("sum(weight)") + weights["intercept"])
        keep_cols = movies.drop("features").columns
        return movies.join(genre_scores, "movieid", "left").select(
            *keep_cols, prediction.alias("prediction")
        )
