"""Naive Bayes as a ``pyspark.ml`` stage, so that text steps and model are saved as one pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryspark.functions.text import NA_TEXT, WORD_PATTERN
from wryspark.operators.naive_bayes import NaiveBayesModel, nb_fit, nb_scores
from wryspark.operators.vocab import count_vocabulary
from wryspark.session import checkpoint_root


class NaiveBayesLabeler(Estimator, HasInputCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits on a column of tokens (``inputCol``) and one of labels 0 and 1."""

    def __init__(self, inputCol: str = "tokens", labelCol: str = "label", predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> NaiveBayesLabelerModel:
        checkpoint_root(dataset.sparkSession)
        rows = dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), F.col(self.getInputCol()).alias("tokens")).checkpoint()
        model = nb_fit(rows, count_vocabulary(rows, numbered=False).checkpoint())
        model.table = model.table.checkpoint()
        return self._copyValues(NaiveBayesLabelerModel(model))


class NaiveBayesLabelerModel(Model, HasInputCol, HasLabelCol, HasPredictionCol, MLWritable, MLReadable):
    """Adds the more probable label to each row; rows and their other columns stay as they are."""

    def __init__(self, model: NaiveBayesModel | None = None) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = [c for c in dataset.columns if c != self.getPredictionCol()]
        # Only the key goes with every token: whole rows would be copied as often as their texts have
        # tokens. Written once, so that keys stay the same until the labels are joined back.
        checkpoint_root(dataset.sparkSession)
        rows = dataset.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")).checkpoint()
        scored = nb_scores(rows.select("row_key", F.col("row")[self.getInputCol()].alias("tokens")), self.model, key="row_key")
        labelled = rows.join(scored.select("row_key", "prediction"), "row_key")
        return labelled.select("row.*", F.col("prediction").alias(self.getPredictionCol()))

    def write(self) -> MLWriter:
        return _LabelerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LabelerReader()


class _LabelerWriter(MLWriter):
    """Parameters and priors as JSON, the terms' probabilities as a table."""

    def __init__(self, stage: NaiveBayesLabelerModel) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        model = self.stage.model
        # A class without rows has a prior of minus infinity, which JSON lacks.
        priors = {str(c): p if p > float("-inf") else None for c, p in model.log_priors.items()}
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"vocabSize": model.vocab_size, "logPriors": priors})
        model.table.write.parquet(f"{path}/terms")


class _LabelerReader(MLReader):
    def load(self, path: str) -> NaiveBayesLabelerModel:
        spark = self.sparkSession
        saved = DefaultParamsReader.loadMetadata(path, spark)
        priors = {int(c): float("-inf") if p is None else p for c, p in saved["logPriors"].items()}
        stage = NaiveBayesLabelerModel(NaiveBayesModel(spark.read.parquet(f"{path}/terms"), saved["vocabSize"], priors))
        stage._resetUid(saved["uid"])
        DefaultParamsReader.getAndSetParams(stage, saved)
        return stage


def comment_labeler(text: str = "comment") -> Pipeline:
    """From raw text to a label: null read as 'nan', word tokens, naive Bayes."""
    pattern = WORD_PATTERN.replace("\\", "\\\\")
    tokens = f"regexp_extract_all(coalesce(`{text}`, '{NA_TEXT}'), '{pattern}', 0)"
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {tokens} AS tokens FROM __THIS__"), NaiveBayesLabeler()])
