"""Canonical region names used by the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower

from civic_metrics.functions import ColumnOrName
from civic_metrics.functions.text import decode

# The twenty regions of Italy, as spelled in the registry of administrations.
REGIONS = (
    "Abruzzo",
    "Basilicata",
    "Calabria",
    "Campania",
    "Emilia-Romagna",
    "Friuli-Venezia Giulia",
    "Lazio",
    "Liguria",
    "Lombardia",
    "Marche",
    "Molise",
    "Piemonte",
    "Puglia",
    "Sardegna",
    "Sicilia",
    "Toscana",
    "Trentino-Alto Adige/Südtirol",
    "Umbria",
    "Valle d'Aosta/Vallée d'Aoste",
    "Veneto",
)


def normalise_region(text: ColumnOrName) -> Column:
    """Map `text` to its canonical name in `REGIONS`, ignoring case. Return null if there is no match."""
    return decode(lower(text), {name.lower(): name for name in REGIONS})
