"""Default member countries, used when the input has no ``country_mapping`` table."""

# The bank's own code, the ISO 3166 alpha-3 code and the Spanish name of each borrowing member.
# The bank's codes are not ISO alpha-2: CH is Chile and ES is El Salvador.
DEFAULT_MEMBERS = (
    ("AR", "ARG", "Argentina"),
    ("BA", "BRB", "Barbados"),
    ("BH", "BHS", "Bahamas"),
    ("BL", "BLZ", "Belice"),
    ("BO", "BOL", "Bolivia"),
    ("BR", "BRA", "Brasil"),
    ("CH", "CHL", "Chile"),
    ("CO", "COL", "Colombia"),
    ("CR", "CRI", "Costa Rica"),
    ("DR", "DOM", "República Dominicana"),
    ("EC", "ECU", "Ecuador"),
    ("ES", "SLV", "El Salvador"),
    ("GU", "GTM", "Guatemala"),
    ("GY", "GUY", "Guyana"),
    ("HA", "HTI", "Haití"),
    ("HO", "HND", "Honduras"),
    ("JA", "JAM", "Jamaica"),
    ("ME", "MEX", "México"),
    ("NI", "NIC", "Nicaragua"),
    ("PN", "PAN", "Panamá"),
    ("PR", "PRY", "Paraguay"),
    ("PE", "PER", "Perú"),
    ("SU", "SUR", "Surinam"),
    ("TT", "TTO", "Trinidad y Tobago"),
    ("UR", "URY", "Uruguay"),
    ("VE", "VEN", "Venezuela"),
)
