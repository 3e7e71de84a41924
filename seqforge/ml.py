"""`pyspark.ml` stages that wrap the operators and the regressor for pipelines and tuning.

Stages reference the dictionary by its Parquet path, so the whole pipeline can be persisted.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from seqforge.functions.sampling import VALIDATION_FRACTION, is_held_out, get_split_name
from seqforge.model.example_set import ExampleSet
from seqforge.model.network import Network
from seqforge.model.scoring import score
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import load_network, save_network
from seqforge.model.training import fit
from seqforge.model.training_set import training_set
from seqforge.operators.dictionary import Dictionary
from seqforge.operators.examples import build_examples
from seqforge.operators.windows import build_sliding_windows

# Maps each ML param name to its `TrainingSettings` field.
_SETTING_FIELDS = {
    "learningRate": "learning_rate",
    "momentum": "momentum",
    "batchSize": "batch_size",
    "windowSize": "window_size",
    "epochs": "epochs",
    "averagingFrequency": "averaging_frequency",
    "roundsPerEpoch": "rounds_per_epoch",
    "seed": "seed",
}
_DEFAULTS = {
    **{
        name: getattr(TrainingSettings, field)
        for name, field in _SETTING_FIELDS.items()
    },
    "sequenceCols": ["seq_id"],
    "validationShare": VALIDATION_FRACTION,
}


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments and applies the package defaults."""

    sequenceCols = _make_param(
        "sequenceCols", "columns naming a sequence", TypeConverters.toListString
    )
    windowSize = _make_param(
        "windowSize", "context tokens per window", TypeConverters.toInt
    )
    seed = _make_param("seed", "seed of all random choices", TypeConverters.toInt)

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(
            **{name: _DEFAULTS[name] for name in _DEFAULTS if self.hasParam(name)}
        )
        self._set(**params)

    def _window_key(self) -> list[str]:
        return [*self.getOrDefault("sequenceCols"), "pos"]


class _DictionaryStage(_Stage):
    dictionaryPath = _make_param(
        "dictionaryPath", "table of token vectors", TypeConverters.toString
    )

    def _dictionary(self, dataset: DataFrame) -> Dictionary:
        path = self.getOrDefault("dictionaryPath")
        return Dictionary.from_table(dataset.sparkSession.read.parquet(path))


class SlidingWindows(_Stage, Transformer):
    """Builds sliding windows of `context` and `target` from rows of `pos` and `token`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sequence_cols = self.getOrDefault("sequenceCols")
        return build_sliding_windows(
            dataset, self.getOrDefault("windowSize"), keys=sequence_cols
        )


class ValidationSplit(_Stage, Transformer):
    """Adds a `split` column (`train` or `validation`) to windows, independent of partitioning."""

    validationShare = _make_param(
        "validationShare", "share to hold out", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fraction = self.getOrDefault("validationShare")
        seed = self.getOrDefault("seed")
        is_validation = is_held_out(*self._window_key(), share=fraction, seed=seed)
        return dataset.withColumn("split", get_split_name(is_validation))


class WindowEmbedder(_DictionaryStage, Transformer):
    """Adds `features` and `label` array columns to windows, for use with other estimators."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_examples(
            dataset, self._dictionary(dataset), self.getOrDefault("windowSize")
        )


class NextTokenRegressor(_DictionaryStage, Estimator):
    """Fits the network to windows, excluding validation rows if a `split` column is present."""

    learningRate = _make_param("learningRate", "step size", TypeConverters.toFloat)
    momentum = _make_param("momentum", "Nesterov momentum", TypeConverters.toFloat)
    batchSize = _make_param("batchSize", "examples per minibatch", TypeConverters.toInt)
    epochs = _make_param("epochs", "passes over the examples", TypeConverters.toInt)
    averagingFrequency = _make_param(
        "averagingFrequency", "minibatches between two averagings", TypeConverters.toInt
    )
    roundsPerEpoch = _make_param(
        "roundsPerEpoch", "averagings in an epoch", TypeConverters.toInt
    )

    def _fit(self, dataset: DataFrame) -> NextTokenModel:
        settings = TrainingSettings(
            **{
                field: self.getOrDefault(name)
                for name, field in _SETTING_FIELDS.items()
            }
        )
        train_df = (
            dataset.filter("split = 'train'") if "split" in dataset.columns else dataset
        )
        with training_set(
            train_df,
            self._dictionary(dataset),
            settings,
            count=train_df.count(),
            keys=self._window_key(),
        ) as training_data:
            network, _ = fit(training_data, settings)
        return self._copyValues(NextTokenModel(network))


class NextTokenModel(_DictionaryStage, Model):
    """Adds `prediction` and `loss` columns to windows."""

    def __init__(self, network: Network | None = None, **params: Any) -> None:
        super().__init__(**params)
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        examples = ExampleSet.of(
            dataset, self._dictionary(dataset), self.network.shape.window_size
        )
        return score(examples, self.network, dataset.columns, ["prediction", "loss"])

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params, weights and optimizer state."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved by `write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_network(self.sparkSession, self.instance.network, f"{path}/network")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NextTokenModel:
        model = super().load(path)
        model.network = load_network(self.sparkSession, f"{path}/network")
        return model
