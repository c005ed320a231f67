"""Tests that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from spendscape.queries.listing import all_queries

DOCS = Path(__file__).parents[1] / "docs"


def test_query_guide_documents_every_query():
    guide = (DOCS / "queries.md").read_text()
    for name, query in all_queries().items():
        assert f"`{name}`" in guide and inspect.getdoc(query) in guide
    assert all((DOCS / link).exists() for link in re.findall(r"\((\.\./\S+)\)", guide))
