"""A fitted classifier together with its preprocessing."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.errors import ValidationError
from duebook.model.classifiers import ModelCandidate, with_score
from duebook.model.preprocessing import Preprocessing, TrainingSet
from duebook.model.tree_scoring import BatchScoredTrees, TreeScorer
from duebook.sources.commit_log import CommitLog, new_subfolder_name
from duebook.sources.files import HadoopPath
from duebook.sources.schemas import SHARE


@dataclass(frozen=True)
class PaymentModel:
    """Predicts the probability of full payment for each row of the feature table."""

    name: str
    preprocessing: Preprocessing
    classifier: PipelineModel

    @classmethod
    def fit(cls, training: TrainingSet, candidate: ModelCandidate) -> Self:
        if training.size == 0:
            raise ValidationError("there are no rows to train on")
        return cls(candidate.name, training.preprocessing, candidate.fit(training))

    @property
    def spark(self) -> SparkSession:
        return self.preprocessing.target_encoder.table.sparkSession

    def score(self, features: DataFrame, row_id: str = "id_cxc") -> DataFrame:
        """Add the predicted probability as `score` (unrounded) and `prob_pago` (four decimals). Both are non-null."""
        if isinstance(self.classifier, BatchScoredTrees):
            encoded = self.preprocessing.target_encoder.transform(features, row_id)
            score = self.classifier.scorer.column(
                self.spark, self.preprocessing.inputs()
            )
            scored = encoded.withColumn("score", score).drop("encoded")
        else:
            scored = with_score(
                self.preprocessing.transform(features, row_id), self.classifier
            )
        return scored.withColumn(
            "prob_pago", expr("int(rint(score * 10000)) * 0.0001").cast(SHARE)
        )

    def save(self, path: str) -> None:
        """Atomically replace the model at `path`, so that no job can load a mix of two models."""
        log = CommitLog(self.spark, path)
        previous_commit = log.latest()
        folder = new_subfolder_name()
        self.preprocessing.save(self.spark, f"{path}/{folder}/preprocessing")
        self.classifier.save(f"{path}/{folder}/classifier")
        if isinstance(self.classifier, BatchScoredTrees):
            HadoopPath(self.spark, f"{path}/{folder}/scorer.json").create_json(
                vars(self.classifier.scorer)
            )
        log.commit({"name": self.name, "folder": folder}, after=previous_commit)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`, or raise `MissingInputError` if there is none."""
        commit = CommitLog(spark, path).require_latest()
        folder = f"{path}/{commit['folder']}"
        preprocessing = Preprocessing.load(spark, f"{folder}/preprocessing")
        classifier = PipelineModel.load(f"{folder}/classifier")
        scorer_path = HadoopPath(spark, f"{folder}/scorer.json")
        if scorer_path.exists():
            classifier = BatchScoredTrees(
                classifier.stages, TreeScorer(**scorer_path.read_json())
            )
        return cls(commit["name"], preprocessing, classifier)
