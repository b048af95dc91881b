"""Streaming jobs that fetch and embed images."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import materialize, repartition_if_small
from pricewright.operators.fetching import FETCH_RESULT, fetch_links
from pricewright.operators.pictures import Encoder, embed_pictures, newest_per_product
from pricewright.plans.picture_embedding import EMBEDDED_FILE, embeddable_files
from pricewright.sources.transports import Transport
from pricewright.streaming.job import StreamJob, get_first_occurrences
from pricewright.streaming.sinks import AppendTable, UpsertTable


class LinkFetch(StreamJob):
    """Fetch each image link only on its first occurrence in a listing, and store the response body or error."""

    def __init__(self, spark: SparkSession, base_dir: str, transport: Transport):
        super().__init__(spark, base_dir)
        self.transport = transport
        self.table = AppendTable(spark, f"{base_dir}/bodies", FETCH_RESULT)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return get_first_occurrences(source_df, "image_link")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances when the batch is consumed, so materialize it even on replay.
        links_df = materialize(batch_df)
        if not self.table.holds(batch_id):
            self.table.append(fetch_links(links_df, self.transport), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ImageEmbeddings(StreamJob):
    """Embed incoming image files and keep the latest embedding per product, regardless of arrival order."""

    def __init__(self, spark: SparkSession, base_dir: str, encoder: Encoder):
        super().__init__(spark, base_dir)
        self.encoder = encoder
        self.table = UpsertTable(
            spark, f"{base_dir}/vectors", EMBEDDED_FILE, newest_per_product
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return embeddable_files(source_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            embed_pictures(repartition_if_small(batch_df), self.encoder), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("modified_at")
