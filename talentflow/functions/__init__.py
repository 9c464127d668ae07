"""Column-level functions: date normalisation, JSON encoding, missing markers."""

from talentflow.functions.dates import (
    clean_date,
    lenient_date,
    strict_date_iso,
    with_clean_date,
)
