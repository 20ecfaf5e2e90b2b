"""Date-partitioned tables exposed as SQL views that are refreshed on every commit, by any job."""

import json
import logging
from urllib.parse import quote, unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from ratemill.sources.stored_table import PERIOD, DatedTable, TableVersion

log = logging.getLogger(__name__)

# Contains an empty marker file <view>/<number> for each table version that a catalog view has referenced.
VIEW_FOLDER = "_views"

_session_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


class PublishedTable(DatedTable):
    """A table whose views are recreated on each commit, because a view references one version's directories."""

    def publish(self, view_name: str) -> None:
        """Expose the table as a SQL view, with an extra ``period`` column for partition pruning.

        An unqualified name creates a temporary view that tracks this application's commits. A database-qualified
        name creates a catalog view and records it alongside the table, so commits by later jobs refresh it too.
        """
        if "." in view_name:
            self._publish_in_catalog(view_name)
        else:
            _session_views.setdefault(self.spark, {})[view_name] = self._path("").uri
            self._with_period().createOrReplaceTempView(view_name)

    def commit(self, version: TableVersion) -> None:
        super().commit(version)
        for view_name in self._catalog_views():
            if self.spark.catalog.databaseExists(view_name.rpartition(".")[0]):
                self._publish_in_catalog(view_name)
            else:
                log.warning(
                    "The view %s is not in this session's catalog, and stays at an earlier version",
                    view_name,
                )
        table_uri = self._path("").uri
        for session, views in list(_session_views.items()):
            shares_context = session.sparkContext is self.spark.sparkContext
            for view_name in [
                name
                for name, uri in views.items()
                if uri == table_uri and shares_context
            ]:
                PublishedTable(
                    session, self.location, self.schema, self.dated_by
                ).publish(view_name)

    def _publish_in_catalog(self, view_name: str) -> None:
        version = self.current()
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {self._as_sql(version)}")
        marker = self._path(
            f"{VIEW_FOLDER}/{quote(view_name, safe='')}/{version.number:010d}"
        )
        if not marker.exists():
            marker.create(b"")

    def _catalog_views(self) -> dict[str, int]:
        """Return the latest recorded table version for each catalog view."""
        markers = {
            view: self._path(f"{VIEW_FOLDER}/{view}").names()
            for view in self._path(VIEW_FOLDER).names()
        }
        return {
            unquote(view): int(max(filter(str.isdigit, names), default=0))
            for view, names in markers.items()
        }

    def _versions_in_use(self) -> list[TableVersion]:
        """Return the views' recorded versions and all later ones, as a job may stop before recording a view update."""
        latest_version = self.current().number
        version_numbers = range(
            max(1, min(self._catalog_views().values(), default=latest_version)),
            latest_version + 1,
        )
        return [
            TableVersion(**json.loads(self._commit_file(number).read()))
            for number in version_numbers
        ]

    def _with_period(self) -> DataFrame:
        return self._scan(
            self.current(),
            None,
            StructType([*self.schema, StructField(PERIOD, DateType())]),
        )

    def _as_sql(self, version: TableVersion) -> str:
        """Build a standalone Spark SQL query that lists only this version's directories."""
        if not version.parts:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
            return f"SELECT {', '.join(null_columns)}, CAST(NULL AS date) AS {PERIOD} WHERE false"
        data_path = str(self._path("data"))
        partition_dirs = ",".join(
            path.removeprefix("data/") for path in version.parts.values()
        )
        path_glob = f"{data_path}/{{{partition_dirs}}}".replace("`", "``")
        base_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
        return f"SELECT {', '.join(version.columns)}, {PERIOD} FROM parquet.`{path_glob}` WITH ('basePath' = '{base_path}')"
