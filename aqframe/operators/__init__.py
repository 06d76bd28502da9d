"""DataFrame operators over daily station series.

Every operator takes and returns a DataFrame and works on all stations at
once; ``station_id`` is the series key throughout.
"""
