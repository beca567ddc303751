"""The library's standard reports on its catalogue, staff, members and loans."""
