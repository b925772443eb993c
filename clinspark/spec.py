"""Feature specification of the intensive-care tables.

Everything that decides the shape of the model-ready tables lives here: the
label and demographic columns, the 17 chart features in output order, which
features are categorical, their one-hot vocabularies and the scores of the
coma-scale labels. The values are part of the output schema and must not be
reordered: indicator columns follow the vocabulary order given here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Outcome labels and demographics, in output order.
LABELS = ("Outcome", "LOS", "Readmission")
DEMOGRAPHICS = ("Age", "Sex")

# The 17 chart features, in output order. The spelling "Glascow" is part of the
# published column set and is kept on purpose.
FEATURES = (
    "Capillary refill rate",
    "Diastolic blood pressure",
    "Fraction inspired oxygen",
    "Glascow coma scale eye opening",
    "Glascow coma scale motor response",
    "Glascow coma scale total",
    "Glascow coma scale verbal response",
    "Glucose",
    "Heart Rate",
    "Height",
    "Mean blood pressure",
    "Oxygen saturation",
    "Respiratory rate",
    "Systolic blood pressure",
    "Temperature",
    "Weight",
    "pH",
)

# The three coma-scale components whose scores add up to the total.
GCS_COMPONENTS = (
    "Glascow coma scale eye opening",
    "Glascow coma scale motor response",
    "Glascow coma scale verbal response",
)
GCS_TOTAL = "Glascow coma scale total"

# Features that are one-hot encoded in one-hot mode.
CATEGORICAL = (
    "Capillary refill rate",
    "Glascow coma scale eye opening",
    "Glascow coma scale motor response",
    "Glascow coma scale total",
    "Glascow coma scale verbal response",
)

# One-hot vocabularies, in indicator-column order.
VOCABULARY = {
    "Capillary refill rate": ("0.0", "1.0"),
    "Glascow coma scale eye opening": (
        "1 No Response", "2 To pain", "3 To speech", "4 Spontaneously",
        "None", "Spontaneously", "To Pain", "To Speech",
    ),
    "Glascow coma scale motor response": (
        "1 No Response", "2 Abnorm extensn", "3 Abnorm flexion", "4 Flex-withdraws",
        "5 Localizes Pain", "6 Obeys Commands", "Abnormal Flexion", "Abnormal extension",
        "Flex-withdraws", "Localizes Pain", "No response", "Obeys Commands",
    ),
    "Glascow coma scale total": (
        "10", "11", "12", "13", "14", "15", "3", "4", "5", "6", "7", "8", "9",
    ),
    "Glascow coma scale verbal response": (
        "1 No Response", "1.0 ET/Trach", "2 Incomp sounds", "3 Inapprop words",
        "4 Confused", "5 Oriented", "Confused", "Inappropriate Words",
        "Incomprehensible sounds", "No Response", "No Response-ETT", "Oriented",
    ),
}

# Scores of the coma-scale component labels (exact, case-sensitive match).
LABEL_SCORES = {
    "Glascow coma scale eye opening": {
        "None": 0, "1 No Response": 1, "2 To pain": 2, "To Pain": 2,
        "3 To speech": 3, "To Speech": 3, "4 Spontaneously": 4, "Spontaneously": 4,
    },
    "Glascow coma scale motor response": {
        "1 No Response": 1, "No response": 1, "2 Abnorm extensn": 2, "Abnormal extension": 2,
        "3 Abnorm flexion": 3, "Abnormal Flexion": 3, "4 Flex-withdraws": 4, "Flex-withdraws": 4,
        "5 Localizes Pain": 5, "Localizes Pain": 5, "6 Obeys Commands": 6, "Obeys Commands": 6,
    },
    "Glascow coma scale verbal response": {
        "No Response-ETT": 1, "No Response": 1, "1 No Response": 1, "1.0 ET/Trach": 1,
        "2 Incomp sounds": 2, "Incomprehensible sounds": 2, "3 Inapprop words": 3,
        "Inappropriate Words": 3, "4 Confused": 4, "Confused": 4, "5 Oriented": 5, "Oriented": 5,
    },
}

# Unit rules: which variables are converted, and the item-label hint that selects
# the conversion (matched ignoring case).
TEMPERATURE = "Temperature"
WEIGHT = "Weight"
HEIGHT = "Height"
CAPILLARY_REFILL = "Capillary refill rate"

# Bedside-note categories of the older system that build the first-day document,
# in document order. The trailing space of "Physician " is significant.
NOTE_CATEGORIES = ("Physician ", "Nursing", "Nursing/other")

# De-identification header left behind after cleaning discharge notes.
PLACEHOLDER_HEADER = "name unit no admission date discharge date date of birth "

DEFAULT_MAX_WINDOW = 7
DEFAULT_HORIZON_DAYS = 30
AGE_CAP = 90


def column_name(feature: str) -> str:
    """Column name of a feature: lower-case, each run of other characters one '_'."""
    return re.sub(r"[^a-z0-9]+", "_", feature.lower()).strip("_")


def indicator_name(feature: str, value: str) -> str:
    """Column name of a one-hot indicator, ``<feature column>-><value>``."""
    return f"{column_name(feature)}->{value}"


# Values of a healthy adult, which stand in for variables not measured yet.
NORMAL_VALUES = {
    "Capillary refill rate": 0, "Diastolic blood pressure": 59, "Fraction inspired oxygen": 0.21,
    "Glascow coma scale eye opening": 4, "Glascow coma scale motor response": 6, "Glascow coma scale verbal response": 5,
    "Glucose": 128, "Heart Rate": 86, "Height": 170, "Mean blood pressure": 77, "Oxygen saturation": 98,
    "Respiratory rate": 19, "Systolic blood pressure": 118, "Temperature": 36.6, "Weight": 81, "pH": 7.4,
}


@dataclass(frozen=True)
class FeatureSpec:
    """The feature set of the daily tables; override to build other feature sets."""

    features: tuple = FEATURES
    gcs_components: tuple = GCS_COMPONENTS
    gcs_total: str = GCS_TOTAL
    categorical: tuple = CATEGORICAL
    vocabulary: dict = field(default_factory=lambda: dict(VOCABULARY))
    label_scores: dict = field(default_factory=lambda: dict(LABEL_SCORES))

    @property
    def charted(self) -> tuple:
        """Features read from chart rows (all but the derived coma-scale total)."""
        return tuple(f for f in self.features if f != self.gcs_total)

    @property
    def numeric(self) -> tuple:
        """Features that are never categorical."""
        return tuple(f for f in self.features if f not in self.categorical)

    def columns(self) -> list:
        return [column_name(f) for f in self.features]


DEFAULT_SPEC = FeatureSpec()
