"""Predicting a catalog row's genre from its audio features with Spark MLlib.

Training and scoring are distributed MLlib stages: unreadable feature text is
imputed with the training mean, features are standardised, and a multinomial
logistic regression is fitted. Rows whose ``id % holdout_modulus == 0`` are
held out for scoring, the rest train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.parsing import decimal_value

TEXT_FEATURES = ("danceability", "energy", "speechiness", "acousticness", "liveness", "valence",
                 "loudness")
NUMBER_FEATURES = ("instrumentalness", "tempo")


def audio_features(tracks: DataFrame) -> DataFrame:
    """Catalog rows with a genre and their audio features as doubles (NULL when unreadable)."""
    return (tracks.where(F.col("id").isNotNull() & F.col("track_genre").isNotNull())
            .select("id", "track_id", "track_genre",
                    *[decimal_value(c).alias(c) for c in TEXT_FEATURES],
                    *[F.col(c).cast("double").alias(c) for c in NUMBER_FEATURES]))


def predict_genres(tracks: DataFrame, holdout_modulus: int = 5, max_iter: int = 200
                   ) -> DataFrame:
    """Fit on the training rows and predict the genre of every held-out row."""
    rows = audio_features(tracks)
    held_out = (F.col("id") % holdout_modulus) == 0
    train, test = rows.where(~held_out), rows.where(held_out)
    features = list(TEXT_FEATURES + NUMBER_FEATURES)
    imputed = [f"{c}_filled" for c in features]
    labels = StringIndexer(inputCol="track_genre", outputCol="label", handleInvalid="keep")
    stages = [
        labels,
        Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           family="multinomial", regParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    names = model.stages[0].labels
    scored = model.transform(test)
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=names)
    return decoded.transform(scored).select("id", "track_id", "track_genre", "predicted_genre")
