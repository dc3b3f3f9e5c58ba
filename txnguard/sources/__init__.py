"""Readers: catalog tables, uploaded CSV lines, BI manifests and schema reports."""
