from castlytics.cli import main

main()
