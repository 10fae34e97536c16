"""Column names and schemas of position reports and of the stored input tables."""

# The eight report fields in feed order, and their names in the header of a CSV export.
REPORT_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
EXPORT_HEADER = ("Time", "VID", "Spd", "XWay", "Lane", "Dir", "Seg", "Pos")

# Location keys from coarsest to finest: highway and direction, one-mile segment, exact position.
CARRIAGEWAY_KEYS = ("xway", "dir")
SEGMENT_KEYS = (*CARRIAGEWAY_KEYS, "seg")
PLACE_KEYS = (*SEGMENT_KEYS, "pos")

REPORT_SCHEMA = ", ".join(f"{field} int" for field in REPORT_FIELDS)

TABLE_SCHEMAS = {
    "position_reports": (
        "report_id bigint, delivery int, time_s int, vid bigint, spd int, "
        "xway bigint, lane int, dir int, seg int, pos int"
    ),
    "report_lines": "line_id bigint, file_name string, line string",
    "export_lines": "file_name string, line_no bigint, line string",
    "text_lines": "line_id bigint, sent_at timestamp, line string",
    "stop_labels": "report_id bigint, is_accident boolean",
    "control_zones": "zone_id bigint, first_seg int, last_seg int, dir int, limit_mph int",
    "documents": "doc_id bigint, text string, lang string",
}
