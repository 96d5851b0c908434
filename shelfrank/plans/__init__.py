"""Jobs and reports: each takes a session, an input folder and an optional output folder."""
