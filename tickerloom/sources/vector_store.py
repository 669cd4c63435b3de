"""An embedding cache keyed by model and text, so that each distinct text is embedded only once per model."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models.embedding import Embedder, embedding
from tickerloom.operators.rows import earliest
from tickerloom.operators.skew import salted_join
from tickerloom.session import materialize
from tickerloom.sources.model_tags import write_model_tag
from tickerloom.sources.store import KeyedTable

VECTOR_SCHEMA = "digest string, origin_id bigint, origin_index int, vector array<float>"

_ORIGIN_COLUMNS = ["origin_id", "origin_index"]


class VectorStore:
    """The embedding cache for one model. Indexing jobs can share it, but only one may write at a time."""

    def __init__(self, spark: SparkSession, location: str, embedder: Embedder):
        path = f"{location}/model-{quote(embedder.name, safe='').replace('%', '+')}"
        write_model_tag(spark, path, embedder)
        self.table = KeyedTable(spark, path, VECTOR_SCHEMA, ["digest"])
        self._embedder = embedder

    def embedded(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add the SHA-256 ``digest`` and embedding ``vector`` of each chunk's ``content``, both null for null content.

        Uncached texts are embedded and stored first. ``order_by`` names two numeric columns that order the chunks;
        ``origin_id`` and ``origin_index`` hold their values for the chunk that first introduced the text. A replayed
        batch finds all its texts in the cache, so it returns the same rows without calling the model.
        """
        df = materialize(df.withColumn("digest", F.sha2("content", 256)))
        texts_df = (
            df.select("digest", "content", *order_by)
            .toDF("digest", "content", *_ORIGIN_COLUMNS)
            .dropna(subset="digest")
        )
        stored_df = self.table.lookup(texts_df).select("digest")
        new_df = self.table.by_bucket(
            earliest(texts_df, ["digest"], _ORIGIN_COLUMNS).join(
                stored_df, "digest", "left_anti"
            )
        )
        self.table.write(
            new_df.withColumn("vector", embedding("content", self._embedder))
        )
        # Force a sort-merge join: vectors compress so well that their on-disk size could trigger a broadcast.
        return salted_join(
            df, self.table.lookup(texts_df).hint("merge"), ["digest"], "left"
        )
