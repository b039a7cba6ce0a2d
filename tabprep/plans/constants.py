"""Domain constants of the property and shopper pipelines.

These values fix the pipelines' results, so they are written out plainly.
"""

from __future__ import annotations

import datetime as _dt

# The ten residential land uses kept by the acquisition, matched exactly.
RESIDENTIAL_USES = (
    "Single Family Residential",
    "Mobile Home",
    "Townhouse",
    "Cluster Home",
    "Condominium",
    "Cooperative",
    "Row House",
    "Bungalow",
    "Manufactured, Modular, Prefabricated Homes",
    "Inferred Single Family Residential",
)

# Sales whose parcel's latest sale falls after this date are not acquired.
SALE_CUTOFF = _dt.date(2017, 12, 31)

# County FIPS code -> short county name, and -> indicator column of the fuller preparation.
COUNTY_NAMES = {6037.0: "LA", 6059.0: "OC", 6111.0: "VC"}
COUNTY_FLAGS = {"LA": 6037.0, "Orange": 6059.0, "Ventura": 6111.0}

# Reference year for building age.
AGE_YEAR = 2017

# The city region id of the city of Los Angeles (the ``cola`` flag).
CITY_OF_LA = 12447.0

# Fixed right-closed bins of the fuller preparation: (edges, labels).
AGE_BINS = ([0, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140],
            [0, .066, .133, .20, .266, .333, .40, .466, .533, .60, .666, .733, .8, .866, .933])
TENTHS = [0, .1, .2, .3, .4, .5, .6, .7, .8, .9]
ACRES_BINS = ([0, .10, .15, .25, .5, 1, 5, 10, 20, 50, 200], TENTHS)
SQFT_BINS = ([0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000], TENTHS)
STRUCTURE_DOLLAR_SQFT_BINS = ([0, 25, 50, 75, 100, 150, 200, 300, 500, 1000, 1500], TENTHS)
LOT_DOLLAR_SQFT_BINS = ([0, 1, 5, 20, 50, 100, 250, 500, 1000, 1500, 2000], TENTHS)

# Log-error intervals of the fuller preparation (unlabelled: named by interval text).
LOGERROR_EDGES = [-5, -.2, -.05, .05, .2, 4]

# Decade bins of the basic preparation: (1878, 1909] is 1900, then one per decade to 2010.
YEAR_BUILT_BINS = ([1878, 1909, 1919, 1929, 1939, 1949, 1959, 1969, 1979, 1989, 1999, 2009, 2019],
                   [1900, 1910, 1920, 1930, 1940, 1950, 1960, 1970, 1980, 1990, 2000, 2010])

# Homes built after this year count as post-war builds.
POST_WAR_YEAR = 1945

# Basic preparation: lot-size cap, then sequential outlier columns (after renaming).
LOT_SIZE_CAP = 200000
BASIC_OUTLIER_COLUMNS = ["bedrooms", "bathrooms", "area", "tax_value", "tax_amount", "lot_size"]
# The same six columns under their source names.
BASIC_OUTLIER_SOURCE_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
                                "structuretaxvaluedollarcnt", "taxamount", "lotsizesquarefeet"]

# Fuller preparation: sequential outlier columns (source names, log error included).
FULL_OUTLIER_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
                        "taxvaluedollarcnt", "taxamount", "lotsizesquarefeet", "logerror"]

# Columns the fuller preparation drops right after acquisition (besides repeated names).
TRIMMED_DROPS = ["transactiondate", "parcelid", "id", "heatingorsystemtypeid",
                 "propertyzoningdesc", "buildingqualitytypeid", "censustractandblock",
                 "propertycountylandusecode", "calculatedbathnbr", "finishedsquarefeet12",
                 "fullbathcnt", "heatingorsystemdesc"]

# Renames of the basic preparation (source name -> prepared name).
BASIC_RENAMES = {
    "propertylandusetypeid": "prop_land_id",
    "parcelid": "parcel_id",
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "buildingqualitytypeid": "building_quality_id",
    "calculatedbathnbr": "calculated_bath_bed",
    "calculatedfinishedsquarefeet": "area",
    "finishedsquarefeet12": "finished_liv_area",
    "fips": "county",
    "fullbathcnt": "full_bath_cnt",
    "lotsizesquarefeet": "lot_size",
    "rawcensustractandblock": "census_tract",
    "regionidcity": "region_id_city",
    "regionidcounty": "region_id_county",
    "regionidzip": "zip_code",
    "roomcnt": "room_count",
    "unitcnt": "unit_count",
    "yearbuilt": "year_built",
    "structuretaxvaluedollarcnt": "tax_value",
    "assessmentyear": "assessment_year",
    "taxamount": "tax_amount",
    "censustractandblock": "census_tract_block",
    "logerror": "log_error",
    "max_transactiondate": "transaction_date",
    "heatingorsystemdesc": "heating_desc",
    "propertylandusedesc": "property_desc",
}

# Renames of the fuller preparation (source name -> prepared name).
FULL_RENAMES = {
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "calculatedfinishedsquarefeet": "area",
    "fips": "county",
    "lotsizesquarefeet": "lot_size",
    "rawcensustractandblock": "census_tract",
    "regionidcity": "region_id_city",
    "regionidcounty": "region_id_county",
    "regionidzip": "zip_code",
    "roomcnt": "room_count",
    "unitcnt": "unit_count",
    "yearbuilt": "year_built",
    "structuretaxvaluedollarcnt": "tax_value",
    "assessmentyear": "assessment_year",
    "landtaxvaluedollarcnt": "land_value",
    "taxvaluedollarcnt": "total_tax",
    "taxamount": "tax_amount",
    "max_transactiondate": "transaction_date",
    "propertylandusedesc": "property_desc",
}

# Columns scaled by the basic exploration, and the extra ones of the fuller preparation.
BASIC_SCALED = ["bedrooms", "bathrooms", "area", "year_built", "lot_size", "latitude", "longitude",
                "bed_and_bath"]
FULL_SCALED = BASIC_SCALED + ["zip_code", "assessment_year", "tax_value", "room_count",
                              "unit_count", "tax_rate", "land_dollar_per_sqft", "census_tract",
                              "age_bin"]

# Features scored against log error by the basic exploration (prepared names).
SELECTION_FEATURES = ["year_built", "area", "bedrooms", "bathrooms", "latitude", "longitude"]

# Columns the fuller preparation fills by mode.
MODE_FILL_COLUMNS = ["unitcnt", "yearbuilt", "regionidzip", "regionidcounty"]

# The seven code keys of the parcel roll.
LOOKUP_KEYS = ["airconditioningtypeid", "architecturalstyletypeid", "buildingclasstypeid",
               "heatingorsystemtypeid", "storytypeid", "typeconstructiontypeid",
               "propertylandusetypeid"]

# Split proportions and seed shared by every pipeline.
TEST_SHARE, VALIDATE_SHARE, SPLIT_SEED = 0.2, 0.3, 123

# Columns scaled in the shopper preparation.
SHOPPER_SCALED = ["age", "spending_score", "annual_income"]

# Map-point language codes.
LANGUAGE_CODES = {"English": 0, "French": 1, "German": 2}
