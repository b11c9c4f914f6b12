"""Compare model catalogs downloaded at different times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commensa.operators.releases import compare_catalogs, differing_models
from commensa.scaling.tasks import run_concurrently
from commensa.scratch import materialize
from commensa.sources.bundles import BUNDLE_SUFFIX, model_catalogs, with_checksums
from commensa.sources.delimited import write_table
from commensa.sources.files import Folder
from commensa.sources.paths import join_path, require_path_absent
from commensa.sources.tables import concat_tables


def read_model_bundles(
    spark: SparkSession, folders: Sequence[str], out_dir: str
) -> DataFrame:
    """Read all bundles in ``folders`` and return the ``compare_catalogs`` result.

    Models that differ between catalogs or are missing from some are written to ``differences``. Bundles without a
    readable catalog are written to ``rejected``.
    """
    require_path_absent(spark, out_dir)
    files = concat_tables(
        Folder(spark, folder, BUNDLE_SUFFIX).links() for folder in folders
    )
    catalog_rows, rejected = model_catalogs(files)
    compared = materialize(
        compare_catalogs(materialize(with_checksums(catalog_rows, files), "catalogs")),
        "compared",
    )
    run_concurrently(
        spark,
        lambda: write_table(
            differing_models(compared), join_path(out_dir, "differences")
        ),
        lambda: write_table(rejected, join_path(out_dir, "rejected")),
    )
    return compared
