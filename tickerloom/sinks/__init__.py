"""Writers that publish outputs atomically and never delete data from earlier runs."""
