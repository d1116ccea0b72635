"""Small made-up officer rows and lookups for unit tests (invented names and codes)."""

import datetime as dt

from rosterstar.specs import OFFICERS_SCHEMA, STAR_DIMENSIONS, lookup_schema

D = dt.date


def officer(id, name="Test Person", gender="F", dob=D(1980, 1, 1), doa=D(2005, 6, 1), status="Active", wef=D(2010, 1, 1),
            qual=21, dom=1, source=1, cadre=1, post=1, dept=1, loc=5001, level=1):
    return (id, name, gender, dob, doa, status, wef, qual, dom, source, cadre, post, dept, loc, level)


def officers_df(spark, rows):
    return spark.createDataFrame(rows, OFFICERS_SCHEMA)


def lookups(spark, overrides=None):
    """One-row lookups whose keys match ``officer``'s default codes, labels awkward on purpose."""
    base = {
        "qual_info": [(21, "Graduate")],
        "source_info": [(1, "Direct")],
        "post_info": [(1, "Secretary")],
        "dept_info": [(1, "Finance")],
        "domicile_info": [(1, "NULL")],
        "cadre_info": [(1, "AB")],
        "location_info": [(5001, ' Capital, "Old" Town ')],
        "pay_level_info": [(1, "Band 1")],
    }
    base.update(overrides or {})
    return [(d, spark.createDataFrame(base[d.table], lookup_schema(d))) for d in STAR_DIMENSIONS]
