"""Encoding and boosted trees as stages of a ``pyspark.ml.Pipeline``.

    pipeline = Pipeline(stages=[
        RareLevelEncoder(inputCols=["browser", "language"]),
        BoostedTreesClassifier(idCol="id", labelCol="destination", settings={"num_rounds": 20}),
    ])
    model = pipeline.fit(users)
    model.write().save(path)
    PipelineModel.load(path).transform(new_users).select("id", "ranking")

Pipelines are saved before or after fitting, and reloaded in another session.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasProbabilityCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripcast.functions import vocab
from tripcast.operators.boosting import BoostedTreesModel, BoostedTreesTrainer, BoostParams, assemble
from tripcast.operators.encoding import EncodingModel, fit_rare_pooling, label_dictionary
from tripcast.operators.ranking import decode_labels, top_k_indices
from tripcast.session import run_folder


class _FittedWriter(MLWriter):
    def __init__(self, stage: "_Fitted"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.fitted.save(self.sparkSession, f"{path}/fitted")


class _FittedReader(MLReader):
    def __init__(self, stage_type: type["_Fitted"]):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> "_Fitted":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.stage_type(self.stage_type.fitted_type.load(self.sparkSession, f"{path}/fitted"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _Fitted(Model, MLReadable, MLWritable):
    """A fitted stage: its parameters, and an object of the library that can save itself."""

    fitted_type: type

    def __init__(self, fitted):
        super().__init__()
        self.fitted = fitted

    def write(self) -> MLWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FittedReader(cls)


class RareLevelEncoder(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pools rare levels of ``inputCols`` and adds one 0/1 column per remaining level."""

    share = Param(Params._dummy(), "share", "levels held by a smaller share of the rows are pooled", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, share: float | None = None):
        super().__init__()
        self._setDefault(share=vocab.RARE_SHARE)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RareLevelEncoderModel":
        fitted = fit_rare_pooling(dataset, self.getInputCols(), self.getOrDefault(self.share))
        return self._copyValues(RareLevelEncoderModel(fitted))


class RareLevelEncoderModel(_Fitted, HasInputCols):
    fitted_type = EncodingModel
    share = RareLevelEncoder.share

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", *self.fitted.indicator_columns())


class _RankingParams(HasInputCols, HasLabelCol, HasProbabilityCol):
    idCol = Param(Params._dummy(), "idCol", "column that tells rows apart when they are sampled", TypeConverters.toString)
    settings = Param(Params._dummy(), "settings", "BoostParams by name; the others keep their defaults", TypeConverters.identity)
    stateDir = Param(Params._dummy(), "stateDir", "folder from which a stopped fit resumes", TypeConverters.toString)
    rankingCol = Param(Params._dummy(), "rankingCol", "the most probable labels, best first", TypeConverters.toString)
    k = Param(Params._dummy(), "k", "number of labels in the ranking", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="id", settings={}, rankingCol="ranking", k=vocab.TOP_K)


class BoostedTreesClassifier(_RankingParams, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees over ``inputCols``, by default every number column but the id and the label.

    Rows without a label are not learned from. Without ``stateDir`` each fit starts anew.
    """

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        labelCol: str | None = None,
        idCol: str | None = None,
        settings: dict | None = None,
        stateDir: str | None = None,
        probabilityCol: str | None = None,
        rankingCol: str | None = None,
        k: int | None = None,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesRanker":
        label, row_id = self.getLabelCol(), self.getOrDefault(self.idCol)
        if self.isDefined(self.inputCols):
            features = self.getInputCols()
        else:
            features = [f.name for f in dataset.schema if isinstance(f.dataType, T.NumericType) and f.name not in (label, row_id)]
        state = self.getOrDefault(self.stateDir) if self.isDefined(self.stateDir) else run_folder(dataset.sparkSession, "trees")
        trainer = BoostedTreesTrainer(BoostParams(**self.getOrDefault(self.settings)), state)
        fitted = trainer.fit(dataset, features, label, row_id, label_dictionary(dataset, label))
        return self._copyValues(BoostedTreesRanker(fitted))


class BoostedTreesRanker(_Fitted, _RankingParams):
    """Adds each row's class probabilities, in label order, and its most probable labels."""

    fitted_type = BoostedTreesModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.fitted.check_input(dataset.columns)
        packed = f"{self.uid}_features"
        probability = self.getProbabilityCol()
        scored = self.fitted.predict(assemble(dataset, self.fitted.features, packed), packed, probability).drop(packed)
        top = top_k_indices(probability, self.getOrDefault(self.k))
        return scored.withColumn(self.getOrDefault(self.rankingCol), decode_labels(top, self.fitted.labels))
