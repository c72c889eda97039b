"""DuckDB SQL reference queries for the exact corpus jobs. They compare all pairs, so they only suit small datasets."""

from importlib.resources import files

NEAR_DUPLICATE_CLASSES = (
    files(__package__)
    .joinpath("near_duplicate_classes.sql")
    .read_text(encoding="utf-8")
)
LINE_DEDUP = files(__package__).joinpath("line_dedup.sql").read_text(encoding="utf-8")
RANKED_DOCUMENTS = (
    files(__package__).joinpath("ranked_documents.sql").read_text(encoding="utf-8")
)
