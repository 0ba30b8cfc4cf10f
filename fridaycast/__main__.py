from fridaycast.cli import main

main()
