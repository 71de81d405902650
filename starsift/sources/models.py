"""Versioned model storage."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from starsift.functions.text import Cleaner, cleaner_name
from starsift.model.weights import WeightsModel
from starsift.sources.folders import Folder
from starsift.sources.releases import ReleaseManager

log = logging.getLogger(__name__)

Model = PipelineModel | WeightsModel

# Version assigned to a model that another program saved directly in the store's root directory.
PLAIN_MLLIB_VERSION = 0

_METADATA_FILE = "_notes.json"
_WEIGHTS_FILE = "weights.json"
_POLL_SECONDS = 2.0


class CleanerMismatchError(ValueError):
    """Raised when the model was trained with a different text cleaner."""


class ModelStore:
    """Saves and loads versioned models for text preprocessed by ``cleaner`` or the built-in cleaner.

    Each save writes a new ``version=N`` directory, which becomes current only once it is complete.
    Readers therefore never see a partial model, and a failed save leaves the current one intact. Until
    a version exists, a plain MLlib pipeline in the root directory is served without being modified.
    """

    def __init__(self, spark: SparkSession, path: str, cleaner: Cleaner | None = None):
        self._spark = spark
        self._cleaner = cleaner_name(cleaner)
        self._root = Folder(spark, path)
        self._versions = ReleaseManager(spark, path)
        self._loaded: tuple[int, Model] | None = None

    @contextmanager
    def release(self, model: Model) -> Iterator[tuple[int, Folder]]:
        """Save a new version and yield it with its directory for extra artifacts. Commits when the block succeeds."""
        with self._versions.release() as version:
            folder = self._versions[version]
            if isinstance(model, WeightsModel):
                (folder / _WEIGHTS_FILE).write_text(json.dumps(vars(model)))
            else:
                model.write().session(self._spark).save(folder.path)
            (folder / _METADATA_FILE).write_text(json.dumps({"cleaner": self._cleaner}))
            yield version, folder

    def save(self, model: Model) -> int:
        """Save ``model`` as the current model, without extra artifacts, and return its version."""
        with self.release(model) as (version, _):
            return version

    def roll_back(self) -> int:
        """Withdraw the current version and return the previous one, which becomes current again."""
        available_versions = list(islice(self._versions.standing(), 2))
        if len(available_versions) == 1 and self._has_plain_model():
            available_versions.append(PLAIN_MLLIB_VERSION)
        if len(available_versions) < 2:
            raise LookupError(f"{self._root.path} has no earlier version to go back to")
        self._versions.withdraw(available_versions[0])
        return available_versions[1]

    def notes(self, version: int) -> dict:
        """Return a version's metadata. A model without metadata is assumed to use the built-in cleaner."""
        metadata_file = self._versions[version] / _METADATA_FILE
        return (
            json.loads(metadata_file.read_text())
            if metadata_file.exists()
            else {"cleaner": cleaner_name(None)}
        )

    def current_version(self) -> int | None:
        """Return the latest complete version that has not been withdrawn, or None if there is none."""
        version = next(self._versions.standing(), None)
        return (
            PLAIN_MLLIB_VERSION
            if version is None and self._has_plain_model()
            else version
        )

    def load(self, wait_seconds: float = 0) -> tuple[int, Model]:
        """Return the current version and its model. The model is cached until the version changes."""
        deadline = time.monotonic() + wait_seconds
        while (version := self.current_version()) is None:
            if time.monotonic() >= deadline:
                raise FileNotFoundError(f"no complete model in {self._root.path}")
            time.sleep(_POLL_SECONDS)
        return version, self.load_version(version)

    def load_version(self, version: int) -> Model:
        """Load a specific model version, whether or not it is still current."""
        folder = (
            self._root if version == PLAIN_MLLIB_VERSION else self._versions[version]
        )
        if not (
            self._has_plain_model()
            if version == PLAIN_MLLIB_VERSION
            else folder.is_marked()
        ):
            raise FileNotFoundError(f"no complete model in {folder.path}")
        if (required_cleaner := self.notes(version)["cleaner"]) != self._cleaner:
            raise CleanerMismatchError(
                f"the model in {folder.path} needs the cleaner {required_cleaner}, not {self._cleaner}"
            )
        return self._read(version, folder)

    def _read(self, version: int, folder: Folder) -> Model:
        if self._loaded is None or self._loaded[0] != version:
            log.info("loading the model in %s", folder.path)
            if (folder / _WEIGHTS_FILE).exists():
                self._loaded = (
                    version,
                    WeightsModel(**json.loads((folder / _WEIGHTS_FILE).read_text())),
                )
            else:
                self._loaded = (
                    version,
                    PipelineModel.read().session(self._spark).load(folder.path),
                )
        return self._loaded[1]

    def _has_plain_model(self) -> bool:
        """Check for a complete plain MLlib model. It has no marker, so load it to verify every stage's files."""
        if not (self._root / "metadata").exists():
            return False
        try:
            self._read(PLAIN_MLLIB_VERSION, self._root)
        except (Py4JJavaError, PySparkException, TypeError, ValueError) as error:
            log.warning(
                "the model in %s does not load: %s",
                self._root.path,
                str(error).partition("\n")[0],
            )
            return False
        return True
