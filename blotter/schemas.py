"""Fixed schemas of the incident feeds and the community-area lookup.

The incident feed is a 30-column CSV whose columns are bound by position;
only the community-area number is typed (integer), every other field stays
text so codes keep their leading zeros and coordinates keep their digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 incident columns as the feed serves them, in served order.
INCIDENT_COLUMNS = [
    "ID", "Case Number", "Date", "Block", "IUCR", "Description", "Primary Type",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
    "Historical Wards 2003-2015", "Zip Codes", "Community Areas",
    "Census Tracts", "Wards", "Boundaries - ZIP Codes", "Police Districts",
    "Police Beats",
]

# The same 30 columns in lower snake case, as stored in the raw incident table.
RAW_INCIDENT_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "description", "primary_type",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
    "historical_wards_2003_2015", "zip_codes", "community_areas",
    "census_tracts", "wards", "boundaries_zip_codes", "police_districts",
    "police_beats",
]

INCIDENT_INT_COLUMNS = {"Community Area"}

INCIDENT_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in INCIDENT_INT_COLUMNS else T.StringType(), True)
    for name in INCIDENT_COLUMNS
])

# The 10 lookup columns in served order; AREA_NUM_1 is the only typed one.
AREA_COLUMNS = [
    "the_geom", "PERIMETER", "AREA", "COMAREA", "COMAREA_ID", "AREA_NUMBA",
    "COMMUNITY", "AREA_NUM_1", "SHAPE_AREA", "SHAPE_LEN",
]

AREA_INT_COLUMNS = {"AREA_NUM_1"}

AREA_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in AREA_INT_COLUMNS else T.StringType(), True)
    for name in AREA_COLUMNS
])

# Renames applied to the incident columns; the published names are irregular
# (FBI_code, ZIP_codes_B, historical_wards), so they are listed, not derived.
INCIDENT_RENAMES = {
    "Case Number": "case_number",
    "Primary Type": "primary_type",
    "Location Description": "location_description",
    "Community Area": "community_area",
    "FBI Code": "FBI_code",
    "X Coordinate": "X_coordinate",
    "Y Coordinate": "Y_coordinate",
    "Updated On": "updated_on",
    "Zip Codes": "zip_codes",
    "Community Areas": "community_areas",
    "Historical Wards 2003-2015": "historical_wards",
    "Census Tracts": "census_tracts",
    "Boundaries - ZIP Codes": "ZIP_codes_B",
    "Police Districts": "police_districts",
    "Police Beats": "police_beats",
}

# The published incident table, in this order.
OUTPUT_COLUMNS = [
    "ID", "case_number", "Arrest", "Domestic", "IUCR", "Date", "primary_type",
    "COMMUNITY", "Location",
]

OUTPUT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in OUTPUT_COLUMNS])

# Lineage columns the raw incident table carries next to the 30 data columns.
LINEAGE_COLUMNS = ["run_id", "feed"]
