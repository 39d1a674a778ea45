"""Jobs that build and publish the fleet health report and its underlying views."""
