"""Table and checkpoint locations of one environment."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

ENVIRONMENTS = ("dev", "prod")
# Tables every generation of an environment shares.
SHARED = ("bronze_orders",)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Layout:
    """Where an environment keeps its tables and checkpoints."""

    root: str
    env: str = "dev"
    generation: int = 0
    # Catalog schema of the tables; the environment's own if empty.
    database: str = ""

    def __post_init__(self) -> None:
        if self.env not in ENVIRONMENTS:
            raise ValueError(f"environment must be one of {ENVIRONMENTS}")

    @property
    def schema(self) -> str:
        return self.database or f"{self.env}_retail"

    def _base(self, name: str) -> str:
        if name in SHARED or self.generation == 0:
            return os.path.join(self.root, self.env)
        return os.path.join(self.root, self.env, f"generation={self.generation}")

    def table(self, name: str) -> str:
        return os.path.join(self._base(name), "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self._base(name), "checkpoints", name)

    @property
    def catalog(self) -> str:
        """Home of the catalog schema; the tables themselves lie under ``table``."""
        return os.path.join(self.root, self.env, "catalog")

    def next_generation(self) -> "Layout":
        """The same environment with fresh silver and downstream tables and checkpoints; bronze is shared."""
        return replace(self, generation=self.generation + 1)

    @property
    def generations(self) -> str:
        return os.path.join(self.root, self.env, "_generations")

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"


def new_layout(spark: SparkSession, label: str) -> Layout:
    """A fresh development environment with a catalog schema of its own, for one job run."""
    root = new_run_root(spark, label)
    return Layout(root, database=os.path.basename(root).replace("-", "_"))


def current_layout(spark: SparkSession, root: str, env: str = "dev") -> Layout:
    """The environment's layout at its latest published generation."""
    layout = Layout(root, env)
    try:
        row = spark.read.schema("generation int").json(layout.generations).agg({"generation": "max"}).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return layout
        raise
    return Layout(root, env, int(row[0])) if row and row[0] is not None else layout
