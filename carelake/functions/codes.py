"""Clinical code lists, thresholds and bands used by the operators, held as data."""

# ICD-10 prefixes and the condition category each maps to (case-sensitive prefix match).
CONDITION_PREFIXES = [
    ("E11", "Diabetes"),
    ("I50", "Heart Failure"),
    ("J44", "COPD"),
    ("E78", "Hyperlipidemia"),
    ("N18", "Chronic Kidney Disease"),
    ("F32", "Depression"),
    ("J45", "Asthma"),
    ("I25", "Coronary Artery Disease"),
    ("E66", "Obesity"),
]
# Codes matched exactly rather than by prefix ('I10.1' is not hypertension).
CONDITION_EXACT = [("I10", "Hypertension")]
OTHER_CATEGORY = "Other"

# The five chronic-disease flags of population health: (flag column, category, display name).
CHRONIC_FLAGS = [
    ("has_diabetes", "Diabetes", "Diabetes"),
    ("has_heart_failure", "Heart Failure", "Heart Failure"),
    ("has_copd", "COPD", "COPD"),
    ("has_hypertension", "Hypertension", "Hypertension"),
    ("has_ckd", "Chronic Kidney Disease", "Chronic Kidney Disease"),
]

# Comorbidity feature flags: (feature, category).
COMORBIDITY_FLAGS = [
    ("has_diabetes", "Diabetes"),
    ("has_chf", "Heart Failure"),
    ("has_copd", "COPD"),
    ("has_hypertension", "Hypertension"),
    ("has_ckd", "Chronic Kidney Disease"),
    ("has_depression", "Depression"),
    ("has_cad", "Coronary Artery Disease"),
    ("has_obesity", "Obesity"),
]
CLUSTER_FLAGS = ["has_diabetes", "has_chf", "has_copd", "has_hypertension", "has_ckd"]

# Age groups and risk categories: (exclusive upper bound, label); the rest gets the last label.
AGE_GROUPS = [(30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74")]
AGE_GROUP_LAST = "75+"
RISK_CATEGORIES = [(1.5, "Low"), (3.0, "Medium")]
RISK_CATEGORY_LAST = "High"

# Length-of-stay bands: (inclusive upper bound, label); the rest, NULL included, is extended.
LOS_BANDS = [(0, "Same Day"), (2, "Short (1-2 days)"), (5, "Medium (3-5 days)"), (10, "Long (6-10 days)")]
LOS_BAND_LAST = "Extended (>10 days)"

# Index dispositions that never count a readmission.
READMISSION_EXCLUDED_DISPOSITIONS = ["Expired", "Against Medical Advice"]
READMISSION_WINDOW_DAYS = 30

# Discharge destinations, long and short spellings.
SNF_DISPOSITIONS = ["Skilled Nursing Facility", "SNF"]
HOME_HEALTH_DISPOSITIONS = ["Home with Home Health", "Home Health"]
MALE_CODES = ["Male", "M"]

# SIRS criteria: fever above or hypothermia below, heart rate above, respiratory rate above.
SIRS_TEMP_HIGH = 100.4
SIRS_TEMP_LOW = 96.8
SIRS_HEART_RATE = 90
SIRS_RESP_RATE = 20
SIRS_ALERT_MIN_CRITERIA = 2
HYPOXIA_SPO2 = 90

# Plausible physiological ranges used to clamp readings: column -> (low, high).
VITAL_RANGES = {
    "heart_rate": (40, 180),
    "systolic_bp": (60, 220),
    "diastolic_bp": (40, 130),
    "temperature_f": (95.0, 106.0),
    "respiratory_rate": (8, 40),
    "spo2_percent": (70, 100),
}

# Risk tiers on a 0-1 score, closed on the right: (inclusive upper bound, tier).
RISK_TIERS = [(0.2, "Low"), (0.5, "Medium"), (1.0, "High")]

# KPI traffic-light bands (inclusive yellow band) and the direction that is good.
KPI_BANDS = {
    "readmission_rate": (12.0, 15.0, "low"),
    "avg_length_of_stay": (4.0, 6.0, "low"),
    "denial_rate": (10.0, 15.0, "low"),
    "ed_growth": (5.0, 10.0, "low"),
    "collection_rate": (70.0, 85.0, "high"),
}

# Additive readmission scorecard, in points. Ladders apply only their highest step.
SCORE_BASE = 8
SCORE_AGE = [(75, 10), (65, 5)]
SCORE_CHRONIC_COUNT = [(5, 14), (3, 8), (1, 3)]
SCORE_CHRONIC_CODES = [("I50.9", 10), ("J44.1", 7), ("N18.9", 5), ("F32.9", 4)]
SCORE_INDEX_DIAGNOSES = ["I50.9", "J44.1", "A41.9", "J96.01", "I21.9"]
SCORE_INDEX_DIAGNOSIS_POINTS = 8
SCORE_LOS = [(14, 10), (7, 5)]
SCORE_DISPOSITION = [("Skilled Nursing Facility", 6), ("Home with Home Health", 3)]
SCORE_RISK = [(3.5, 8), (2.5, 3)]
SCORE_INSURANCE = [("Medicare", 4), ("Medicaid", 3)]
SCORE_CAP = 70

# Ranking-quality grade and benchmark for ROC AUC.
AUC_GRADES = [(0.80, "excellent"), (0.75, "good"), (0.70, "acceptable")]
AUC_GRADE_LAST = "poor"
AUC_BENCHMARKS = [(0.76, "better"), (0.72, "on par")]
AUC_BENCHMARK_LAST = "below"

# Null-rate traffic lights (percent) and table status bands.
NULL_RED_ABOVE = 20.0
NULL_YELLOW_ABOVE = 5.0
TABLE_OK_BELOW = 5.0
TABLE_WARNING_BELOW = 20.0

# Judge reliability bands on accuracy.
JUDGE_RELIABLE = 0.90
JUDGE_MODERATE = 0.75

# The seven raw clinical sources.
CLINICAL_SOURCES = ["patients", "encounters", "conditions", "medications", "vitals", "clinical_notes", "claims"]
