"""Access to a data folder's tables and configuration for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from laudaria.models.recorded import RecordedModel
from laudaria.models.requests import Endpoint, load_endpoints
from laudaria.plans.evaluation import repartition_small_scan
from laudaria.rules.vocabulary import Vocabulary
from laudaria.sources.tables import read_table
from laudaria.template import Template

DEFAULT_MODEL = "modelo-grande"


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the tables defined in `sources.tables`."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.path, name)

    def spread_table(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it across all cores if it is small."""
        return repartition_small_scan(self.table(name))

    def template(self) -> Template:
        """Load the document template."""
        return Template.from_table(self.table("template_fields"))

    def vocabulary(self) -> Vocabulary:
        """Load the vocabulary used by the extraction rules."""
        return Vocabulary.from_table(self.table("term_map"))

    def endpoints(self) -> dict[str, Endpoint]:
        """Load the model endpoints, keyed by name and in order of preference."""
        return load_endpoints(self.table("model_endpoints"))

    def endpoint(self, name: str = DEFAULT_MODEL) -> Endpoint:
        """Return the prompt and settings of the named model."""
        endpoints = self.endpoints()
        if name not in endpoints:
            raise LookupError(
                f"No model {name!r}; the models are {', '.join(endpoints)}"
            )
        return endpoints[name]

    def recorded_model(self) -> RecordedModel:
        """Return a model that replays responses from the call log."""
        return RecordedModel(self.table("model_replies"))
