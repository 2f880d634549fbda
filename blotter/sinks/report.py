"""Plain-text rendering of the executive report rows (a few dozen rows, gathered on the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame

SECTION_TITLES = {
    "kpi": "Headline figures",
    "quality": "Data quality",
    "top_category": "Top incident categories",
    "hotspot": "Top hotspots",
}
CAVEATS = [
    "Figures describe reported incidents, not all incidents.",
    "Counts are aggregates; nothing here predicts or profiles individuals.",
    "Hotspots are density clusters of report locations, not causes.",
]


def render_markdown(report: DataFrame) -> str:
    """Markdown text of the report rows (section, rank, item, metric, value)."""
    rows = report.orderBy("section", "rank", "metric").collect()  # a few rows for each section
    out = ["# Incident report", ""]
    for section, title in SECTION_TITLES.items():
        part = [r for r in rows if r.section == section]
        if not part:
            continue
        out += [f"## {title}", ""]
        if section in ("kpi", "quality"):
            out += [f"- {r.metric.replace('_', ' ')}: {r.value}" for r in part]
        else:
            items: dict[int, dict] = {}
            for r in part:
                items.setdefault(r.rank, {"item": r.item})[r.metric] = r.value
            for rank in sorted(items):
                rest = ", ".join(f"{k.replace('_', ' ')} {v}" for k, v in items[rank].items() if k != "item")
                out.append(f"{rank}. {items[rank]['item']} ({rest})")
        out.append("")
    out += ["## Caveats", ""] + [f"- {c}" for c in CAVEATS]
    return "\n".join(out) + "\n"
