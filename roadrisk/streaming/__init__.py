"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Sources revise events and monthly data that are years old, so the streams use no watermark and never drop late data.
"""
