"""Jobs that process natural-language text files."""

TEXT_FEED = "text_lines"
