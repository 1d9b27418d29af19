"""Event sources: broker and file-backed topics, stored tables and replays."""
