"""The medallion jobs: raw files to Bronze, Bronze to Silver and Silver to Gold."""
