"""Landing files bound by header name, and the export round trip."""

import math
import os

from pyspark.sql import functions as F

from orderflow.operators.bronze import bronze_rows


def _write(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "".join(line + "\n" for line in lines))


def test_new_lake_continues_published_tables(spark, tmp_path):
    from orderflow.sources.tables import Lake

    first = Lake(spark, str(tmp_path), "continued_lake")
    first.publish(spark.range(2), "numbers")
    first.publish(spark.range(3), "numbers")
    # The same database, and one that knows no tables, as after a restart without a shared catalog.
    for database in ("continued_lake", "restarted_lake"):
        again = Lake(spark, str(tmp_path), database)
        assert "numbers" in again.current and again.table("numbers").count() == 3
