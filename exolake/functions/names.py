"""Derive join keys and URLs from planet names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The public 3D viewer that the warehouse links each planet to.
VISUALIZATION_BASE_URL = "https://eyes.nasa.gov/apps/exo/#/planet/"

_NAME_SEPARATOR_PATTERN = r"(?U)[\s\x1c-\x1f-]+"


def match_key(name: Column) -> Column:
    """Build a join key by lowercasing a name and removing Unicode whitespace and ASCII hyphens."""
    return F.regexp_replace(F.lower(name), _NAME_SEPARATOR_PATTERN, "")


def page_url(name: Column, base_url: str) -> Column:
    """Build the planet's page URL: lowercase name, hyphens for spaces, no URL encoding."""
    slug = F.replace(F.lower(name), F.lit(" "), F.lit("-"))
    return F.concat(F.lit(base_url), slug, F.lit("/"))


def visualization_url(name: Column) -> Column:
    """Build the planet's viewer URL: case preserved, underscores for spaces, no URL encoding."""
    return F.concat(
        F.lit(VISUALIZATION_BASE_URL), F.replace(name, F.lit(" "), F.lit("_"))
    )
