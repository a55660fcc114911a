"""Keyword lists and lookup tables used by the business rules."""

UNKNOWN = "unknown"

# Statuses recognized by the reports. The list is not exhaustive: other values pass through.
CANONICAL_STATUSES = (
    "applied",
    "evaluated",
    "responded",
    "interview",
    "offer",
    "rejected",
    "discarded",
    "skip",
    UNKNOWN,
)

# Maps lowercase English and Spanish aliases to their canonical status.
STATUS_ALIASES = {
    "waiting": "applied",
    "aplicado": "applied",
    "respondido": "responded",
    "entrevista": "interview",
    "oferta": "offer",
    "rechazado": "rejected",
    "descartado": "discarded",
    "no aplicar": "skip",
    "-": UNKNOWN,
    "": UNKNOWN,
}

# Statuses grouped by funnel stage.
ACTIVE_STATUSES = ("applied", "responded", "interview", "evaluated")
POSITIVE_STATUSES = ("responded", "interview", "offer")
SUBMITTED_STATUSES = ("applied", *POSITIVE_STATUSES, "rejected")
SKIPPED_STATUSES = ("skip", "discarded")

# Names of the three sources, as they appear in ``source_detail``.
SHEET = "excel"
TRACKER = "tracker"
CHECKLIST = "pipeline"

# Maps each source to its label in a job's ``source`` column.
SOURCE_LABELS = {SHEET: "career.xlsx", TRACKER: "career-ops", CHECKLIST: "career-ops"}

# Notes with these prefixes describe application materials and are not locations, even if they name a place.
NON_LOCATION_PREFIXES = ("linkedin:", "resume", "cover letter", "oa", "email")

# Notes containing any of these keywords are treated as locations.
LOCATION_KEYWORDS = (
    "remote",
    "san ",
    "new york",
    "los angeles",
    "mountain view",
    "redmond",
    "seattle",
    "beijing",
    "chicago",
    "atlanta",
    "washington",
    "burbank",
    "cupertino",
    "portland",
    "california",
    "francisco",
    "diego",
)

# Reporting regions and the exact location names that belong to each.
REGIONS = {
    "Bay Area / SF": (
        "San Francisco",
        "San Francisco Bay Area",
        "Santa Monica",
        "San Bruno",
        "Redwood City",
    ),
    "Southern CA": (
        "San Diego",
        "San Diego, CA",
        "Orange County HQ",
        "Rancho Cucamonga",
    ),
    "Silicon Valley": ("Santa Clara", "Cupertino", "Mountain View", "San Jose"),
    "CA (unspecified)": ("California",),
    "Seattle / PNW": ("Redmond", "Seattle"),
    "Boston": ("Cambridge",),
    "China": ("Beijing",),
}

# Job titles targeted by the search.
TARGET_TITLES = (
    "data analyst",
    "data operations",
    "data scientist",
    "business intelligence",
    "business analyst",
    "operations analyst",
    "commercial ops",
    "product analyst",
    "research analyst",
    "analytics engineer",
    "analytics developer",
    "machine learning engineer",
    "ml engineer",
    "nlp engineer",
    "applied scientist",
    "ai research engineer",
    "strategy and analytics",
)

# Keywords that mark a title as too senior, and junior keywords that override them.
SENIOR_KEYWORDS = (
    "senior",
    "sr.",
    " sr ",
    "lead",
    "staff",
    "principal",
    "manager",
    "director",
    "head",
)
JUNIOR_KEYWORDS = ("new grad", "entry", "associate", "junior")

# Keywords that identify a job opening as outside the United States.
NON_US_KEYWORDS = (
    "canada",
    "ontario",
    "toronto",
    "london",
    "uk",
    "japan",
    "tokyo",
    "india",
    "singapore",
    "korea",
    "qatar",
    "germany",
    "berlin",
    "mexico",
    "dublin",
)
