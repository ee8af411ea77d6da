"""Fixed lookup lists used by the storm and claims jobs.

The values are data, not logic: state names and codes, the checkup codes, the
provider specialties that make up the general-practice and mental-health
groups, and the radiation and immunology treatment codes.
"""

from __future__ import annotations

# The 50 US state names, upper case, as storm files spell them.
STATE_NAMES: tuple[str, ...] = (
    "ALABAMA", "ALASKA", "ARIZONA", "ARKANSAS", "CALIFORNIA", "COLORADO",
    "CONNECTICUT", "DELAWARE", "FLORIDA", "GEORGIA", "HAWAII", "IDAHO",
    "ILLINOIS", "INDIANA", "IOWA", "KANSAS", "KENTUCKY", "LOUISIANA", "MAINE",
    "MARYLAND", "MASSACHUSETTS", "MICHIGAN", "MINNESOTA", "MISSISSIPPI",
    "MISSOURI", "MONTANA", "NEBRASKA", "NEVADA", "NEW HAMPSHIRE", "NEW JERSEY",
    "NEW MEXICO", "NEW YORK", "NORTH CAROLINA", "NORTH DAKOTA", "OHIO",
    "OKLAHOMA", "OREGON", "PENNSYLVANIA", "RHODE ISLAND", "SOUTH CAROLINA",
    "SOUTH DAKOTA", "TENNESSEE", "TEXAS", "UTAH", "VERMONT", "VIRGINIA",
    "WASHINGTON", "WEST VIRGINIA", "WISCONSIN", "WYOMING",
)

# The 50 two-letter state codes.
STATE_CODES_50: tuple[str, ...] = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "IA",
    "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO",
    "MS", "MT", "NC", "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK",
    "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI",
    "WV", "WY",
)

# The codes a claim's state may carry: the 50 states, DC and Puerto Rico.
STATE_CODES_52: tuple[str, ...] = STATE_CODES_50 + ("DC", "PR")

# Annual wellness visit and welcome-to-Medicare preventive checkup codes.
CHECKUP_CODES: tuple[str, ...] = ("G0402", "G0438", "G0439")

# Provider specialties, upper case, counted as general practice (GP).
GP_TYPES: tuple[str, ...] = (
    "FAMILY PRACTICE", "GENERAL PRACTICE", "GERIATRIC MEDICINE",
    "NURSE PRACTITIONER", "PHYSICIAN ASSISTANT", "PREVENTIVE MEDICINE",
)

# Provider specialties, upper case, counted as mental-health practice (MHP).
MHP_TYPES: tuple[str, ...] = (
    "ADDICTION MEDICINE", "CLINICAL PSYCHOLOGIST", "GERIATRIC PSYCHIATRY",
    "LICENSED CLINICAL SOCIAL WORKER", "NEUROPSYCHIATRY", "PSYCHIATRY",
    "PSYCHOLOGIST (BILLING INDEPENDENTLY)",
)

PROVIDER_GROUPS: dict[str, tuple[str, ...]] = {"GP": GP_TYPES, "MHP": MHP_TYPES}

# Treatment codes by class ('R' radiation, 'I' immunology) and treatment type.
# Each code has exactly one type; 77387 is a General radiation code.
TREATMENTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("R", "Brachytherapy", ("0394T", "0395T", "77770", "77771", "77772", "77778")),
    ("R", "General", ("77014", "77387", "77401", "77402", "77407", "77412", "77750",
                      "G6003", "G6004", "G6005", "G6006", "G6007", "G6008", "G6009",
                      "G6010", "G6011", "G6012", "G6013", "G6014")),
    ("R", "Image Guided", ("G6001", "G6002", "G6017")),
    ("R", "Intracavity", ("77761", "77762", "77763")),
    ("R", "Intraoperative", ("77424", "77425")),
    ("R", "Modulated", ("77385", "77386", "G6015", "G6016")),
    ("R", "Neutron", ("77422", "77423")),
    ("R", "Proton", ("77520", "77521", "77522", "77523", "77524", "77525")),
    ("R", "Stereotactic", ("77371", "77372", "77373")),
    ("R", "Surface", ("77798",)),
    ("I", "Actemra", ("J3262",)),
    ("I", "Arzerra", ("J9302",)),
    ("I", "Avastin", ("C9257", "J9035")),
    ("I", "Benlysta", ("J0490",)),
    ("I", "Bexxar", ("A9544", "A9545", "G3001")),
    ("I", "Campath", ("J9010",)),
    ("I", "Erbitux", ("J9055",)),
    ("I", "Herceptin", ("J9355",)),
    ("I", "Humira", ("J0135",)),
    ("I", "Ilaris", ("J0638",)),
    ("I", "Lucentis", ("J2778",)),
    ("I", "Neumega", ("J2355",)),
    ("I", "Proleukin", ("J9015",)),
    ("I", "Prolia", ("J0897",)),
    ("I", "Remicade", ("J1745",)),
    ("I", "ReoPro", ("J0130",)),
    ("I", "Rituxan", ("J9310",)),
    ("I", "Simponi", ("C9399", "J3590")),
    ("I", "Simulect", ("J0480",)),
    ("I", "Soliris", ("J1300",)),
    ("I", "Stelara", ("J3357",)),
    ("I", "Synagis", ("90378", "A9542", "A9543")),
    ("I", "Tysabri", ("J2323",)),
    ("I", "Vectibix", ("J9303",)),
    ("I", "Xolair", ("J2357",)),
    ("I", "Yervoy", ("J9228",)),
)

# (hcpcs_code, treatment_class, treatment_type), one row per code.
TREATMENT_ROWS: tuple[tuple[str, str, str], ...] = tuple(
    (code, cls, ttype) for cls, ttype, codes in TREATMENTS for code in codes
)

TREATMENT_CODES: tuple[str, ...] = tuple(code for code, _, _ in TREATMENT_ROWS)

# Field positions (0-based) of the 26 columns of a provider-service text line.
CLAIM_FIELDS: tuple[str, ...] = (
    "npi", "last_org_name", "first_name", "middle_initial", "credentials",
    "gender", "entity_code", "street1", "street2", "city", "zip", "state",
    "country", "provider_type", "participation", "place_of_service",
    "hcpcs_code", "hcpcs_description", "drug_indicator", "line_srvc_cnt",
    "bene_unique_cnt", "bene_day_srvc_cnt", "avg_allowed_amt",
    "avg_submitted_chrg_amt", "avg_payment_amt", "avg_standardized_amt",
)

# The eight columns the field rules check, in rule order R1..R8.
VALIDATION_COLUMNS: tuple[str, ...] = (
    "npi", "last_org_name", "first_name", "gender", "entity_code", "state",
    "provider_type", "hcpcs_code",
)

# Field positions (0-based) of the state population text file.
POPULATION_FIELDS: tuple[str, ...] = (
    "state", "state_name", "fips", "total_pop", "adult_pop", "seniors_raw",
    "seniors_pct",
)

# Field positions (0-based) of a storm detail line that the jobs read.
STORM_EVENT_ID_FIELD = 7
STORM_STATE_FIELD = 8
STORM_EVENT_TYPE_FIELD = 12
STORM_MIN_FIELDS = 13

# Names and positions (0-based) of the fields that describe an event in its 26-field line.
STORM_FIELD_COUNT = 26
STORM_EVENT_FIELDS: dict[str, int] = {
    "begin_month": 0, "begin_day": 1, "begin_clock": 2, "event_id": 7, "state": 8, "event_type": 12,
    "time_zone": 16, "injuries": 17, "deaths": 18, "damage": 19, "tor_scale": 21,
    "latitude": 23, "longitude": 24, "narrative": 25,
}
