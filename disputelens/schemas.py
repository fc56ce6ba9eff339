"""Declared schemas, column names and code labels of the dispute data model.

Every raw table is read with a declared schema so that a type drift in a
delivered file fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATE_CODES = T.StructType(
    [
        T.StructField("StateAbb", T.StringType()),
        T.StructField("CCode", T.IntegerType()),
        T.StructField("StateNme", T.StringType()),
    ]
)

CODE_MAPPING = T.StructType(
    [
        T.StructField("CCode", T.IntegerType()),
        T.StructField("iso3", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("StateAbb", T.StringType()),
        T.StructField("CCode", T.IntegerType()),
        T.StructField("StateNme", T.StringType()),
        T.StructField("iso3", T.StringType()),
    ]
)

MILITARY_SPENDING = T.StructType(
    [
        T.StructField("iso3", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("spending", T.DoubleType()),
        T.StructField("share_gdp", T.DoubleType()),
        T.StructField("estimate", T.BooleanType()),
    ]
)

DISPUTE_DYADS = T.StructType(
    [
        T.StructField("disno", T.LongType()),
        T.StructField("statea", T.IntegerType()),
        T.StructField("stateb", T.IntegerType()),
        T.StructField("namea", T.StringType()),
        T.StructField("nameb", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("strtyr", T.IntegerType()),
        T.StructField("endyear", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("fatlev", T.IntegerType()),
        T.StructField("hihost", T.IntegerType()),
        T.StructField("rolea", T.IntegerType()),
        T.StructField("roleb", T.IntegerType()),
        T.StructField("severity", T.DoubleType()),
        T.StructField("severitya", T.DoubleType()),
        T.StructField("severityb", T.DoubleType()),
        T.StructField("war", T.IntegerType()),
        T.StructField("release", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

TRADE_FLOWS = T.StructType(
    [
        T.StructField("ccode1", T.IntegerType()),
        T.StructField("ccode2", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("flow1", T.DoubleType()),
        T.StructField("flow2", T.DoubleType()),
        T.StructField("source1", T.IntegerType()),
        T.StructField("source2", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

ALLIANCE_YEARS = T.StructType(
    [
        T.StructField("pact_id", T.LongType()),
        T.StructField("ccode1", T.IntegerType()),
        T.StructField("ccode2", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("defense", T.IntegerType()),
        T.StructField("neutrality", T.IntegerType()),
        T.StructField("nonaggression", T.IntegerType()),
        T.StructField("entente", T.IntegerType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("pact_name", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Raw dispute columns kept by cleaning, and the clean names they become, in order.
CONFLICT_RENAMES = {
    "disno": "Conflict_ID",
    "statea": "Statecode_A",
    "stateb": "Statecode_B",
    "year": "Year",
    "strtyr": "Start_Year",
    "endyear": "End_Year",
    "outcome": "Outcome",
    "fatlev": "Fatality_Level",
    "hihost": "Hostility",
    "rolea": "Role_A",
    "roleb": "Role_B",
    "severity": "Severity",
    "severitya": "Severity_A",
    "severityb": "Severity_B",
}

RAW_CONFLICT_COLUMNS = list(CONFLICT_RENAMES)
CONFLICT_COLUMNS = list(CONFLICT_RENAMES.values())

CONFLICTS = T.StructType(
    [
        T.StructField("Conflict_ID", T.LongType()),
        T.StructField("Statecode_A", T.StringType()),
        T.StructField("Statecode_B", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Start_Year", T.IntegerType()),
        T.StructField("End_Year", T.IntegerType()),
        T.StructField("Outcome", T.IntegerType()),
        T.StructField("Fatality_Level", T.IntegerType()),
        T.StructField("Hostility", T.IntegerType()),
        T.StructField("Role_A", T.IntegerType()),
        T.StructField("Role_B", T.IntegerType()),
        T.StructField("Severity", T.DoubleType()),
        T.StructField("Severity_A", T.DoubleType()),
        T.StructField("Severity_B", T.DoubleType()),
    ]
)

# Key of one raw dispute row: a dispute, an ordered pair of states and a year.
DISPUTE_ROW_KEY = ["disno", "statea", "stateb", "year"]

# Outcome codes of a dispute and their display labels (state B has a lower-case s).
OUTCOME_LABELS = {
    0: "Ongoing MID",
    1: "Victory for State A",
    2: "Victory for state B",
    3: "Yield by State A",
    4: "Yield by State B",
    5: "Stalemate",
    6: "Compromise",
    7: "Released (for seizures)",
    8: "Unclear",
    9: "Missing",
}

# Role codes of a state in a dispute and their display labels.
ROLE_LABELS = {
    1: "Primary Initiator",
    2: "Joiner on initiator side",
    3: "Primary target",
    4: "Joiner on target side",
}

# Numeric and categorical columns of the raw dispute table that profiling reports on.
DISPUTE_NUMERIC_COLUMNS = ["year", "fatlev", "hihost", "severity", "severitya", "severityb"]
DISPUTE_CATEGORICAL_COLUMNS = ["namea", "nameb", "outcome"]
# Columns whose classes are counted: the categorical ones plus the free-text notes.
DISPUTE_CLASS_COLUMNS = ["namea", "nameb", "notes", "outcome"]
# Names and codes whose association the profile measures.
DISPUTE_CODE_COLUMNS = ["namea", "nameb", "outcome", "rolea", "roleb", "war"]

TABLE_SCHEMAS = {
    "state_codes": STATE_CODES,
    "iso_mapping": CODE_MAPPING,
    "iso_overrides": CODE_MAPPING,
    "military_spending": MILITARY_SPENDING,
    "dispute_dyads": DISPUTE_DYADS,
    "trade_flows": TRADE_FLOWS,
    "alliance_years": ALLIANCE_YEARS,
}
