"""The standard tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import matrix
from tastemill.operators.clustering import ClusterCenters
from tastemill.plans.steps import build_user_ids_df
from tastemill.sources import inputs
from tastemill.sources.inputs import InputSource


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def source(self, table: str) -> InputSource:
        """Return the input source for a table."""
        return InputSource(f"{str(self.folder).rstrip('/')}/{table}.parquet")

    def delivery(self, table: str, text_format: str, suffix: str = "") -> InputSource:
        """Return the input source for a table of raw text lines."""
        return InputSource(
            self.source(table).path, text_format, line_table=True, suffix=suffix
        )

    @property
    def ratings(self) -> DataFrame:
        return inputs.RATINGS.read(self.spark, self.source("rating_log"))

    @property
    def plays(self) -> DataFrame:
        return inputs.PLAYS.read(self.spark, self.source("play_log"))

    @property
    def catalog(self) -> DataFrame:
        return inputs.CATALOG.read(self.spark, self.source("movie_catalog"))

    @property
    def user_vectors(self) -> DataFrame:
        return inputs.USER_VECTORS.read(self.spark, self.source("user_vectors"))

    @property
    def item_vectors(self) -> DataFrame:
        return inputs.ITEM_VECTORS.read(self.spark, self.source("item_vectors"))

    @property
    def requests(self) -> DataFrame:
        return inputs.REQUESTS.read(self.spark, self.source("rec_requests"))

    @property
    def cells(self) -> DataFrame:
        """The rating matrix, deduplicated to the latest rating per user-item pair."""
        return matrix.build_latest_rating_matrix(self.ratings).select(
            *matrix.CELL_COLUMNS
        )

    @property
    def requested_users(self) -> DataFrame:
        return build_user_ids_df(self.spark, self.requests)

    @property
    def requested_vectors(self) -> DataFrame:
        """The stored vectors of the requested users."""
        return matrix.filter_users(self.user_vectors, self.requested_users)

    @property
    def requested_cells(self) -> DataFrame:
        """The requested users' matrix cells, filtered first to avoid shuffling the full log."""
        requested_ratings = matrix.filter_users(self.ratings, self.requested_users)
        return matrix.build_latest_rating_matrix(requested_ratings).select(
            *matrix.CELL_COLUMNS
        )

    def load_centers(self) -> ClusterCenters:
        return ClusterCenters.from_frame(
            inputs.CENTERS.read(self.spark, self.source("cluster_centers"))
        )
