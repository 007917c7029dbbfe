"""Base classes for ML pipeline stages: params with declared defaults, and persistence of fitted models."""

from collections.abc import Callable
from typing import Any, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from riskloom.models import Model
from riskloom.sources.registry import ModelRegistry


class NamedParam(Param):
    """A ``Param`` that is named after its class attribute and stores its default value."""

    def __init__(self, doc: str, default: Any, type_converter: Callable[[Any], Any]):
        super().__init__(Params._dummy(), "", doc, type_converter)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage configured through keyword arguments. Its params are its only persisted state."""

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self.setParams(**kwargs)

    def setParams(self, **kwargs: Any) -> Self:
        """Set the given params, following the MLlib convention."""
        return self._set(**kwargs)

    def values(self, *names: str) -> list[Any]:
        """Return the current or default value of each named param."""
        return [self.getOrDefault(name) for name in names]


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        ModelRegistry(self.sparkSession, path).store([self.instance.model])


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "FittedStage":
        stage = super().load(path)
        (stage.model,) = ModelRegistry(self.sparkSession, path).load_all()
        return stage


class FittedStage(Stage):
    """A pipeline stage that wraps a fitted ``model``.

    Its save directory is also a model registry containing that single model and its category tables.
    """

    def __init__(self, model: Model | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.model = model

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the model."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a stage saved by ``write``."""
        return _ModelReader(cls)
