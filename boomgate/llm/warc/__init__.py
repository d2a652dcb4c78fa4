"""Read and write web archives in the WARC 1.1 format (ISO 28500).

``framing`` serializes and parses individual records, ``writer`` archives a DataFrame of pages, and ``reader`` loads
archives and reassembles segmented records.
"""
