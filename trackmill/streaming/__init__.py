"""Structured Streaming jobs.

Each job takes a stream and a location, and returns an unstarted writer. Start it with a trigger
of your choice, or pass it to `run_available_now` to process the available data and stop. The
checkpoint is stored under the location, so a restarted job resumes where it left off.

No job uses a watermark, so late messages are never dropped.
"""
