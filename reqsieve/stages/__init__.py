"""The six pipeline stages from raw files to a tested detector and published datasets.

Each stage writes its tables to an open release and records metrics, including ``rows_in`` and
``rows_out``, in that release's report.
"""
