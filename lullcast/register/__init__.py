"""Plant register processing: transform XML records into geolocated units and the capacity grid."""
