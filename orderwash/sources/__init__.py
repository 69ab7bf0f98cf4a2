"""Inputs and outputs: declared-schema table reads, CSV sinks, landed CSV text and generators."""
