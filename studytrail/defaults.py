"""Institution-specific defaults. Jobs accept these as parameters, so each can be overridden."""

from datetime import date

# SIS ids of the terms that the activity reports and the grading standards audit cover.
CURRENT_TERM = "2022.Fall"
AUDITED_TERM = "2021.Fall"

# Root of the account hierarchy, and the parent account of the departments.
ROOT_ACCOUNT_ID = 1
ACADEMIC_ACCOUNT_ID = 126

# Base URL and file extension for student photos.
PHOTO_BASE_URL = "https://photos.campus.example/"
PHOTO_EXTENSION = "jpg"

# As-of date for the term census, and the first date excluded from model training.
CENSUS_DATE = date(2022, 11, 14)
MODEL_CUTOFF = date(2022, 10, 31)
