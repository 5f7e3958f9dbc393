import datetime as dt

from scrubjay.schemas import SCHEMAS, Tables

T1 = dt.datetime(2024, 1, 1, 0, 0)
T2 = dt.datetime(2024, 1, 2, 0, 0)
T3 = dt.datetime(2024, 1, 3, 0, 0)
AS_OF = dt.date(2024, 6, 1)


def frame(spark, name, rows):
    """Rows given as dicts; missing columns are NULL."""
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def tables(spark, **rows):
    return Tables.from_dict({n: frame(spark, n, rows.get(n, [])) for n in SCHEMAS})


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())
