"""Individual pipeline steps that can be run in isolation.

Each step returns its inputs alongside its outputs, so an unexpected feature value or
score can be traced to its source. Steps call the same operators as the full jobs.
"""
