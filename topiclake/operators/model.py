"""The text-to-tag topic classifier and its versioned store.

:class:`TopicModel` bundles everything scoring needs, so training and scoring
cannot drift apart:

* a ``PipelineModel`` from text to tag: tokenizer, stop-word remover, count
  vectorizer over the vocabulary terms that carry a weight, IDF weights,
  multinomial logistic regression and the decoder from label index back to tag;
* the label index (tags by descending training frequency, ties by tag),
  saved next to the pipeline, plus its per-tag counts;
* the text-cleaning settings the model was trained with.

The label indexer is deliberately *not* part of the scoring pipeline, so
posts can be scored whatever their own tags are.

:class:`ModelStore` keeps each saved model in its own version folder and
switches a small ``CURRENT`` pointer file only after a model has been written
completely; a failed retrain therefore leaves the previous model in service.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, IDFModel, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.operators import features as feat
from topiclake.operators import regression


@dataclass
class TrainParams:
    """Classifier settings. Defaults are the production settings."""

    vocab_size: int = feat.VOCAB_SIZE
    min_doc_freq: int = feat.MIN_DOC_FREQ
    max_iter: int = 100
    reg_param: float = 0.0
    elastic_net: float = 0.0
    tol: float = 1e-6
    standardization: bool = True
    strict_letters: bool = False
    # Optional caps on the classes the classifier learns (off by default). The
    # coefficient matrix is classes x terms, so a forum with tens of thousands
    # of tags can keep only its most frequent ones; examples of other tags are
    # left out of the classifier's training rows (not of the vocabulary or IDF).
    max_labels: int | None = None
    min_label_count: int = 1
    # Rows are multiplied with the coefficients in blocks of about this size.
    block_size_mb: float = 4.0

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


#: Example rows per training task. Every task returns a dense gradient (classes x
#: terms) on every iteration, so tasks should not be small.
ROWS_PER_TASK = 5000
MIN_TASKS = 4


def informative_terms(vocab: DataFrame, min_doc_freq: int) -> list[str]:
    """The vocabulary terms that reach the minimum document frequency, in vocabulary order.

    All other terms have IDF weight 0 and cannot change a prediction; without them
    the coefficient matrix that the optimiser moves on every iteration is smaller.
    """
    kept = [r.term for r in vocab.where(F.col("df") >= min_doc_freq).orderBy("idx").collect()]
    return kept or [r.term for r in vocab.orderBy("idx").collect()]


@dataclass
class TopicModel:
    pipeline: PipelineModel
    labels: list[str]
    label_counts: DataFrame | None = None
    params: TrainParams = field(default_factory=TrainParams)

    @classmethod
    def fit(cls, docs: DataFrame, params: TrainParams | None = None) -> TopicModel:
        """Fit on training documents ``id, text, tags`` (one row per post).

        ``tags`` is the post's list of ``struct(pos, tag)`` examples; each
        example is one training row for the IDF statistics and the classifier.
        """
        return cls.fit_each(docs, [params or TrainParams()])[0]

    @classmethod
    def fit_each(cls, docs: DataFrame, settings: Sequence[TrainParams]) -> list[TopicModel]:
        """One model per setting, over features that are built once.

        The settings may differ only in those of the regression itself, such as ``reg_param``.
        """
        params = settings[0]
        docs = docs.withColumn("n_rows", F.size("tags"))
        terms = feat.add_terms(docs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            vocab = informative_terms(feat.vocabulary(terms, params.vocab_size), params.min_doc_freq)
            cv = feat.count_vectorizer(vocab, output_col="tf")
            rows = cv.transform(terms).select("id", "tf", F.explode("tags").alias("ex")).select(
                "id", "tf", F.col("ex.tag").alias("tag")
            )
            counts = feat.label_counts(rows)
            if params.min_label_count > 1:
                counts = counts.where(F.col("count") >= params.min_label_count)
            if params.max_labels is not None:
                counts = counts.where(F.col("label") < params.max_labels)
            kept = counts.orderBy("label").collect()
            labels = [r.tag for r in kept]
            counts = counts.sparkSession.createDataFrame(kept, counts.schema)
            idf = IDF(inputCol="tf", outputCol="features", minDocFreq=params.min_doc_freq).fit(rows)
            if len(labels) > 2 and not any(p.reg_param * p.elastic_net for p in settings):
                fitted = cls._fit_documents(cv.transform(terms), kept, idf, settings)
            else:
                fitted = cls._fit_examples(rows, kept, idf, settings)
        finally:
            terms.unpersist()
        decoder = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=labels)
        before = [feat.tokenizer(), feat.stopword_remover(), cv, idf]
        return [
            cls(pipeline=PipelineModel(stages=[*before, lr, decoder]), labels=labels, label_counts=counts, params=p)
            for lr, p in zip(fitted, settings, strict=True)
        ]

    @staticmethod
    def _fit_documents(docs: DataFrame, counts: list[Row], idf: IDFModel, settings: Sequence[TrainParams]) -> list[LogisticRegressionModel]:
        """One regression per setting over documents with term counts ``tf`` and their ``tags``."""
        numbers = {r.tag: i for i, r in enumerate(counts)}
        sizes = [r["count"] for r in counts]
        tasks = min(docs.sparkSession.sparkContext.defaultParallelism, 1 + sum(sizes) // ROWS_PER_TASK)
        spread = docs.select("tf", "tags.tag").repartition(tasks).rdd
        packed = spread.mapPartitions(lambda rows: regression.blocks(rows, numbers)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = idf.idf.toArray()
            return [
                regression.fit(packed, sizes, weights, p.max_iter, p.tol, p.reg_param, p.standardization) for p in settings
            ]
        finally:
            packed.unpersist()

    @staticmethod
    def _fit_examples(rows: DataFrame, counts: list[Row], idf: IDFModel, settings: Sequence[TrainParams]) -> list[LogisticRegressionModel]:
        """The same over one row per example, for two labels at most or an L1 penalty."""
        indexer = StringIndexerModel.from_labels(
            [r.tag for r in counts], inputCol="tag", outputCol="label", handleInvalid="skip"
        )
        labeled = indexer.transform(idf.transform(rows)).select("features", "label")
        labeled = labeled.coalesce(max(MIN_TASKS, sum(r["count"] for r in counts) // ROWS_PER_TASK))
        return [
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=p.max_iter,
                regParam=p.reg_param,
                elasticNetParam=p.elastic_net,
                tol=p.tol,
                standardization=p.standardization,
                family="auto",
                maxBlockSizeInMB=p.block_size_mb,
            ).fit(labeled)
            for p in settings
        ]

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``rawPrediction``, ``probability``, ``prediction``, ``predicted_tag``
        and ``confidence`` (the probability of the predicted label) to rows with text.

        Intermediate feature columns are dropped. Null text must be filtered
        out first.
        """
        src = df if text_col == "text" else df.withColumnRenamed(text_col, "text")
        out = self.pipeline.transform(src)
        probs = vector_to_array(F.col("probability"))
        out = out.withColumn("confidence", F.element_at(probs, F.col("prediction").cast("int") + 1))
        return out.drop("tokens", "filtered", "tf", "features")

    def label_index(self) -> StringIndexerModel:
        return feat.label_indexer(self.labels)

    # Persistence -----------------------------------------------------------------

    def save(self, path: str) -> None:
        """Write pipeline, label index, label counts and settings below ``path``."""
        spark = SparkSession.getActiveSession()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        self.label_index().write().overwrite().save(f"{path}/labels")
        if self.label_counts is not None:
            self.label_counts.write.mode("overwrite").parquet(f"{path}/label_counts")
        storage.write_text(spark, f"{path}/params.json", self.params.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        pipeline = PipelineModel.load(f"{path}/pipeline")
        labels = list(StringIndexerModel.load(f"{path}/labels").labelsArray[0])
        counts = (
            spark.read.parquet(f"{path}/label_counts")
            if storage.exists(spark, f"{path}/label_counts")
            else None
        )
        raw = storage.read_text(spark, f"{path}/params.json")
        params = TrainParams(**json.loads(raw)) if raw else TrainParams()
        return cls(pipeline=pipeline, labels=labels, label_counts=counts, params=params)


# The current model of each store as this application loaded it, by application and
# store, with its version folder. A published version folder is never rewritten,
# so a model loaded once serves later jobs too.
_LOADED: dict[tuple[str, str], tuple[str, TopicModel]] = {}
# The same for models that this application has fitted and published.
_FITTED: dict[tuple[str, str], tuple[str, TopicModel]] = {}


class ModelStore:
    """Versioned model folders under ``root`` with an atomic ``CURRENT`` pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _key(self) -> tuple[str, str]:
        return self.spark.sparkContext.applicationId, self.root

    @property
    def pointer(self) -> str:
        return f"{self.root}/CURRENT"

    def current_path(self) -> str | None:
        name = storage.read_text(self.spark, self.pointer)
        return f"{self.root}/{name.strip()}" if name else None

    def has_model(self) -> bool:
        return self.current_path() is not None

    def publish(self, model: TopicModel) -> str:
        """Save ``model`` as a new version, then point ``CURRENT`` at it."""
        version = f"v{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{version}"
        model.save(path)
        storage.write_text(self.spark, self.pointer, version)
        _FITTED[self._key] = path, model
        return path

    def fitted(self) -> TopicModel | None:
        """The current model as it was fitted, if this application fitted it."""
        path, model = _FITTED.get(self._key, (None, None))
        return model if path == self.current_path() else None

    def load(self) -> TopicModel:
        """The current model (loaded once per application and version)."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no model published under {self.root}")
        if _LOADED.get(self._key, ("",))[0] != path:
            _LOADED[self._key] = path, TopicModel.load(self.spark, path)
        return _LOADED[self._key][1]
