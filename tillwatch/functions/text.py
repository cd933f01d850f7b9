"""SQL expressions for template rendering and HTML escaping."""

from __future__ import annotations

import re

from tillwatch.functions.expressions import quoted

_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def render_template(template: str, **values: str) -> str:
    """Replace each ``{expression}`` placeholder with its value, rendering nulls as ``null``.

    A placeholder may also be a key of ``values``, which keeps long expressions out of the template.
    """
    parts = _PLACEHOLDER.split(template)
    parts[::2] = map(quoted, parts[::2])
    parts[1::2] = [
        f"coalesce(CAST({values.get(placeholder, placeholder)} AS string), 'null')"
        for placeholder in parts[1::2]
    ]
    return f"concat({', '.join(parts)})"


def escape_html(text: str) -> str:
    """Escape ``&``, ``<`` and ``>`` for use in HTML element content."""
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
